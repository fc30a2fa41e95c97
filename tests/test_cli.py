"""The command line: CSV files in, report files out, status 1 on failure."""

from __future__ import annotations

import glob
import os

from reelstats.__main__ import run
from tests.test_golden import MOVIES, P1_DELIMITED, P2_DELIMITED_CUT, RATINGS, TAGS


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text + "\n")
    return path


def _read(folder):
    (part,) = glob.glob(os.path.join(folder, "part-*"))
    with open(part, encoding="utf-8") as fh:
        return fh.read()


def test_cli_writes_both_reports(spark, scratch_dir):
    paths = [_write(scratch_dir, n, t) for n, t in [("m.csv", MOVIES), ("r.csv", RATINGS), ("t.csv", TAGS)]]
    out = os.path.join(scratch_dir, "out")
    status = run(spark, [*paths, out, "3.5", "2", "--ties", "cut", "--format", "delimited"])
    assert status == 0
    assert _read(os.path.join(out, "query1")) == P1_DELIMITED
    assert _read(os.path.join(out, "query2")) == P2_DELIMITED_CUT


def test_cli_staged_run_matches(spark, scratch_dir):
    paths = [_write(scratch_dir, n, t) for n, t in [("m.csv", MOVIES), ("r.csv", RATINGS), ("t.csv", TAGS)]]
    out = os.path.join(scratch_dir, "staged")
    assert run(spark, [*paths, out, "3.5", "2", "--staged"]) == 0
    assert run(spark, [*paths, out, "3.5", "2", "--staged", "--resume"]) == 0
    assert _read(os.path.join(out, "query2")) == P2_DELIMITED_CUT
    plain = os.path.join(scratch_dir, "plain")
    assert run(spark, [*paths, plain, "3.5", "2"]) == 0
    assert run(spark, [*paths, out, "3.5", "2", "--staged", "--resume", "--ties", "keep", "--format", "json"]) == 0
    for report in ("query1", "query2"):
        assert _read(os.path.join(out, report)) == _read(os.path.join(plain, report))


def test_cli_fails_with_status_one(spark, scratch_dir):
    missing = os.path.join(scratch_dir, "missing.csv")
    assert run(spark, [missing, missing, missing, os.path.join(scratch_dir, "out")]) == 1
