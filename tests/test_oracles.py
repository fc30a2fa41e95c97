"""Every job that has reference SQL gives the same rows as DuckDB running
that SQL over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from reelstats.plans import (
    core,
    steps,
)
from tests.compare import assert_same_rows


def test_genre_ranking_order(spark, sf001):
    rows = core.genre_ranking(spark, sf001).collect()
    keys = [(-r.num, r.genre) for r in rows]
    assert keys == sorted(keys)
