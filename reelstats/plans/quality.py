"""Data-quality jobs: rule counts, orphan ids and duplicate catalog ids.

Fact tables are aggregated per movie before they meet the catalog, so the
checks shuffle one row per movie (and task) rather than every event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.catalog import NO_GENRES_MARKER, genre_tokens, release_year
from reelstats.functions.text import WHITESPACE_CLASS
from reelstats.functions.time import in_calendar_range
from reelstats.sources import tables, workspace

CATALOG_RULES = [
    "null_title",
    "null_genres",
    "no_genres_listed",
    "untrimmed_title",
    "missing_release_year",
    "empty_genre_token",
    "duplicate_id",
]

RATING_RULES = [
    "null_movie_id",
    "null_rating",
    "null_ts",
    "nan_rating",
    "rating_out_of_range",
    "rating_off_grid",
    "ts_out_of_range",
    "orphan_movie",
    "repeated_row",
]


def _as_rule_rows(counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame with one column per rule into (rule, rows) rows."""
    pairs = ", ".join(f"'{r}', CAST(coalesce(`{r}`, 0) AS BIGINT)" for r in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {pairs}) AS (rule, rows)"))


def catalog_rule_flags(catalog: DataFrame) -> dict[str, Column]:
    """Row-level catalog rules (all but duplicate_id) as boolean columns."""
    title, genres = F.col("title"), F.col("genres")
    return {
        "null_title": title.isNull(),
        "null_genres": genres.isNull(),
        "no_genres_listed": F.coalesce(genres == F.lit(NO_GENRES_MARKER), F.lit(False)),
        "untrimmed_title": F.coalesce(
            title.rlike(f"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$"), F.lit(False)
        ),
        "missing_release_year": title.isNotNull() & release_year(title).isNull(),
        "empty_genre_token": F.coalesce(
            F.array_contains(genre_tokens(genres), F.lit("")), F.lit(False)
        ),
    }


def catalog_violations(catalog: DataFrame) -> DataFrame:
    """Every catalog row with the rules it breaks: movie_id, title, genres, rule."""
    flags = catalog_rule_flags(catalog)
    per_id = catalog.groupBy("movie_id").agg(F.count("*").alias("_rows"))
    flagged = catalog.join(per_id, "movie_id").select(
        "movie_id",
        "title",
        "genres",
        F.array_compact(
            F.array(
                *[F.when(c, F.lit(name)) for name, c in flags.items()],
                F.when(F.col("_rows") > 1, F.lit("duplicate_id")),
            )
        ).alias("_rules"),
    )
    return flagged.select("movie_id", "title", "genres", F.explode("_rules").alias("rule"))


def catalog_rule_counts(catalog: DataFrame) -> DataFrame:
    """rule, rows: how many catalog rows break each of the seven rules."""
    flags = catalog_rule_flags(catalog)
    per_id = catalog.groupBy("movie_id").agg(
        F.count("*").alias("_rows"),
        *[F.count_if(c).alias(name) for name, c in flags.items()],
    )
    totals = per_id.agg(
        *[F.sum(name).alias(name) for name in flags],
        F.sum(F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0)).alias("duplicate_id"),
    )
    return _as_rule_rows(totals, CATALOG_RULES)


def validate_catalog(spark: SparkSession, store: str) -> DataFrame:
    """rule, rows for the catalog, after writing every breaking row with its
    rule to a quarantine table in a fresh folder under the shared folder."""
    catalog = tables.catalog(spark, store)
    root = workspace.new_run_folder(spark, "validate_catalog")
    catalog_violations(catalog).write.mode("overwrite").parquet(f"{root}/quarantine")
    return catalog_rule_counts(catalog)


def rating_rule_flags() -> dict[str, Column]:
    """Row-level rating rules (all but orphan_movie and repeated_row)."""
    rating, ts = F.col("rating"), F.col("ts")
    valued = rating.isNotNull() & ~F.isnan(rating)
    in_range = (rating >= 0.5) & (rating <= 5.0)
    return {
        "null_movie_id": F.col("movie_id").isNull(),
        "null_rating": rating.isNull(),
        "null_ts": ts.isNull(),
        "nan_rating": F.coalesce(F.isnan(rating), F.lit(False)),
        "rating_out_of_range": valued & ~in_range,
        "rating_off_grid": valued & in_range & (F.floor(rating * 2) != rating * 2),
        "ts_out_of_range": ts.isNotNull() & ~in_calendar_range(ts),
    }


def catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select("movie_id").distinct()


def rating_rule_counts(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """rule, rows: how many rating rows break each of the nine rules.

    Row rules are counted in one pass. Orphans are counted per movie id
    before meeting the catalog ids; repeats come from one aggregate over the
    four columns (exact repeats combine map-side).
    """
    flags = rating_rule_flags()
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("*").alias("_rows"), *[F.count_if(c).alias(n) for n, c in flags.items()]
    )
    known = catalog_ids(catalog).withColumn("_listed", F.lit(True))
    rules = per_movie.join(known, "movie_id", "left").agg(
        *[F.sum(n).alias(n) for n in flags],
        F.sum(
            F.when(F.col("movie_id").isNotNull() & F.col("_listed").isNull(), F.col("_rows"))
        ).alias("orphan_movie"),
    )
    repeats = (
        ratings.groupBy("user_id", "movie_id", "rating", "ts")
        .agg(F.count("*").alias("_n"))
        .agg(F.sum(F.col("_n") - 1).alias("repeated_row"))
    )
    repeated = repeats.select(
        F.lit("repeated_row").alias("rule"),
        F.coalesce(F.col("repeated_row"), F.lit(0)).cast("bigint").alias("rows"),
    )
    return _as_rule_rows(rules, RATING_RULES[:-1]).unionByName(repeated)


def split_ratings(ratings: DataFrame, catalog: DataFrame, root: str) -> None:
    """Write ``root/quarantine`` (rating rows breaking a row or orphan rule,
    one row per rule broken) and ``root/clean`` (the rows breaking none;
    repeats are kept, as repetition is counted but not quarantined)."""
    violations = rating_violations(ratings, catalog)
    violations.write.mode("overwrite").parquet(f"{root}/quarantine")
    flags = rating_rule_flags()
    known = catalog_ids(catalog)
    any_flag = F.lit(False)
    for c in flags.values():
        any_flag = any_flag | F.coalesce(c, F.lit(False))
    listed = ratings.where(F.col("movie_id").isNotNull()).join(known, "movie_id", "left_semi")
    listed.where(~any_flag).select("user_id", "movie_id", "rating", "ts").write.mode(
        "overwrite"
    ).parquet(f"{root}/clean")


def validate_ratings(spark: SparkSession, store: str) -> DataFrame:
    """rule, rows for the ratings, after writing the breaking rows to a
    quarantine table and the valid rows to a clean table in a fresh folder
    under the shared folder."""
    ratings = tables.ratings(spark, store)
    catalog = tables.catalog(spark, store)
    split_ratings(ratings, catalog, workspace.new_run_folder(spark, "validate_ratings"))
    return rating_rule_counts(ratings, catalog)


def rating_violations(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rating rows breaking any row rule or the orphan rule, one row per rule broken.

    Orphan ids are found on distinct movie ids first; only that id list is
    joined back to the rating rows.
    """
    flags = rating_rule_flags()
    known = catalog_ids(catalog).withColumn("_listed", F.lit(True))
    ids = ratings.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    orphan_ids = ids.join(known, "movie_id", "left_anti").withColumn("_orphan", F.lit(True))
    tagged = ratings.join(orphan_ids, "movie_id", "left")
    rules = F.array_compact(
        F.array(
            *[F.when(c, F.lit(n)) for n, c in flags.items()],
            F.when(F.col("_orphan"), F.lit("orphan_movie")),
        )
    )
    return (
        tagged.select("user_id", "movie_id", "rating", "ts", rules.alias("_rules"))
        .select("user_id", "movie_id", "rating", "ts", F.explode("_rules").alias("rule"))
    )


def orphan_ids(ratings: DataFrame, tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """movie_id, ratings, tags for ids the events use but the catalog lacks."""
    ratings = ratings.where(F.col("movie_id").isNotNull())
    tags = tags.where(F.col("movie_id").isNotNull())
    r = ratings.groupBy("movie_id").agg(F.count("*").alias("ratings"))
    t = tags.groupBy("movie_id").agg(F.count("*").alias("tags"))
    both = r.join(t, "movie_id", "full")
    orphans = both.join(catalog_ids(catalog), "movie_id", "left_anti")
    return orphans.select(
        "movie_id",
        F.coalesce("ratings", F.lit(0)).alias("ratings"),
        F.coalesce("tags", F.lit(0)).alias("tags"),
    )


def orphan_events(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, ratings, tags of orphan ids, written as a data-quality table
    in a fresh folder under the shared folder and read back."""
    path = f"{workspace.new_run_folder(spark, 'orphan_events')}/orphans"
    orphan_ids(tables.ratings(spark, store), tables.tags(spark, store), tables.catalog(spark, store)).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def duplicate_catalog_ids(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, rows, versions for ids on two or more catalog rows."""
    catalog = tables.catalog(spark, store)
    return (
        catalog.groupBy("movie_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.struct("title", "genres")).alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )
