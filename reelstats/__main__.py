"""Command line for the report job.

    python -m reelstats MOVIES RATINGS TAGS OUTPUT [THRESHOLD [N]]
        [--ties keep|cut] [--tz ZONE] [--format json|delimited|tuples] [--staged]

MOVIES, RATINGS and TAGS are CSV export files or folders of them. The job
writes OUTPUT/query1 (genre ranking) and OUTPUT/query2 (top movies per
year) and exits with status 1 if any step fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelstats.operators.ranking import CUT, KEEP
from reelstats.plans import report_job, reports
from reelstats.sources import sinks, tables


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="reelstats", description=__doc__.split("\n\n")[0])
    p.add_argument("movies")
    p.add_argument("ratings")
    p.add_argument("tags")
    p.add_argument("output")
    p.add_argument("threshold", nargs="?", type=float, default=reports.DEFAULT_THRESHOLD)
    p.add_argument("n", nargs="?", type=int, default=reports.DEFAULT_N)
    p.add_argument("--ties", choices=[KEEP, CUT], help="default: keep; with --staged: cut")
    p.add_argument("--tz", default="UTC")
    p.add_argument("--format", choices=list(sinks.FORMATS), help="default: json; with --staged: delimited")
    p.add_argument("--staged", action="store_true", help="save and reuse intermediate stages")
    p.add_argument("--resume", action="store_true", help="with --staged, reuse finished stages")
    return p.parse_args(argv)


def run(spark: SparkSession, argv: list[str]) -> int:
    """Run the report job with command-line arguments; 0 on success, 1 if a
    step fails (the first failing step stops the run)."""
    args = parse_args(argv)
    try:
        lines = [tables.text_lines(spark, p, numbered=False) for p in (args.movies, args.ratings, args.tags)]
        if args.staged:
            report_job.run_staged_reports(
                spark, *lines, args.output, args.threshold, args.n, args.tz, resume=args.resume,
                ties=args.ties or CUT, fmt=args.format or sinks.DELIMITED,
            )
        else:
            report_job.run_reports(
                spark, *lines, args.output, args.threshold, args.n,
                args.ties or KEEP, args.tz, args.format or sinks.JSON,
            )
    except Exception as exc:
        print(f"reelstats: {exc}", file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("reelstats-reports").getOrCreate()
    try:
        return run(spark, sys.argv[1:] if argv is None else argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
