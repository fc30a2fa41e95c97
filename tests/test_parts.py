"""What a task groups at a time does not grow with the table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.operators import events
from reelstats.plans import activity

RATINGS = 2000


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("parts"))
    rows = spark.range(RATINGS).select(
        (F.col("id") % 90).alias("user_id"), (F.col("id") % 41).alias("movie_id"),
        (F.col("id") % 10 / 2 + 0.5).alias("rating"), (F.col("id") * 5000 + 10**9).alias("ts"),
    )
    rows.write.parquet(f"{folder}/movie_ratings.parquet")
    catalog = [(m, f"Film {m}", "Drama|Comedy") for m in range(41)]
    spark.createDataFrame(catalog, "movie_id bigint, title string, genres string").write.parquet(
        f"{folder}/movie_catalog.parquet"
    )
    return folder


@pytest.mark.parametrize(
    "query",
    [
        activity.sliding_trending_movies,
        activity.user_rating_sessions,
    ],
)
def test_larger_tables_are_dealt_into_more_parts(spark, store, monkeypatch, query):
    monkeypatch.setattr(events, "PART_ROWS", 50)
    plan = query(spark, store)._jdf.queryExecution().executedPlan().toString()
    assert f", {1 + RATINGS // 50}), REPARTITION_BY_NUM" in plan


def test_current_ratings_come_in_small_parts(spark, store, monkeypatch):
    monkeypatch.setattr(events, "PART_ROWS", 50)
    current = events.current_ratings(spark.read.parquet(f"{store}/movie_ratings.parquet"))
    sizes = current.select(F.spark_partition_id().alias("part")).groupBy("part").count()
    assert sizes.agg(F.max("count")).first()[0] < 150
