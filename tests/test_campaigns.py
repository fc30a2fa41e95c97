"""Campaign weeks and the ranking without them, on made-up ratings."""

from __future__ import annotations

import datetime

from reelstats.plans import campaigns
from reelstats.sources import tables

DAY = 86400
MONDAY = 4 * DAY  # 1970-01-05


def test_ranking_leaves_campaigns_out(spark, scratch_dir):
    quiet = [(user, 1, 3.0, MONDAY + user) for user in range(3)]
    push = [(user, 1, 5.0, MONDAY + 7 * DAY + user) for user in range(5)]
    few = [(user % 4, 2, 5.0 if user else 1.0, MONDAY + 7 * DAY * min(user, 1)) for user in range(9)]
    late = [(9, 1, float("inf"), MONDAY + 8 * DAY)]
    schema = tables.SCHEMAS[tables.RATINGS]
    catalog = spark.createDataFrame([(1, "A", "Drama"), (2, "B", "War")], tables.SCHEMAS[tables.CATALOG])
    weeks = campaigns.write_campaigns(catalog, spark.createDataFrame(quiet + push + few, schema), scratch_dir)
    assert [tuple(r) for r in weeks.collect()] == [(1, datetime.date(1970, 1, 12), 5, 5, 5.0, 3.0)]
    ranking = spark.read.parquet(f"{scratch_dir}/genre_ranking")
    assert [tuple(r) for r in ranking.collect()] == [("War", 1)]
    # Only finite ratings are part of a campaign; others stay in the ranking.
    kept = campaigns.genre_ranking_without(catalog, spark.createDataFrame(quiet + push + late, schema), weeks)
    assert [tuple(r) for r in kept.collect()] == [("Drama", 1)]
