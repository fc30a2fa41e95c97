"""Weighted rendezvous sharding of records by their stable keys.

A record goes to the shard with the highest score -weight / ln(u), where u is a
hash of the record's key and the shard's number, spread over (0, 1). A shard's
score for a key does not depend on the other shards, so a new shard only takes
records to itself and the share of each shard follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.sources import tables

SHARDS = 8


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a key among shards of the given positive weights.
    A null key is a key like any other."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one per shard")
    key = F.col(key) if isinstance(key, str) else key

    def scored(weight: Column, shard: Column) -> Column:
        hashed = F.xxhash64(shard, key)
        # 53 bits of the hash, centred in their step: never 0 or 1.
        u = (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-weight / F.log(u)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*map(F.lit, map(float, weights))), scored))["shard"]


def with_slots(rows: DataFrame, shard: str, key: str, rows_per_block: int = 20_000) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard.

    Rows are numbered inside hashed blocks of a shard and each block starts
    where the one before ends, so no task holds a whole shard. The number of
    blocks follows the number of rows.
    """
    blocks = F.pmod(F.xxhash64(key), F.lit(max(1, rows.count() // rows_per_block)))
    blocked = rows.withColumn("_block", blocks)
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy(shard, "_block").count().select(
        shard, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(shard, "_block").orderBy(key)
    return (
        blocked.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, [shard, "_block"])
        .withColumn("slot", F.col("_start") + F.col("_row"))
        .drop("_block", "_row", "_start")
    )


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard per document.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none) and
    ``grown_shard`` the shard after one more of average weight is added.
    Repeated doc_ids share a shard and get slots of their own. Other columns
    are ignored; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    sharded = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard("doc_id", weights).alias("shard"),
        rendezvous_shard("doc_id", grown).alias("grown_shard"),
    )
    return with_slots(sharded, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_shards(spark: SparkSession, store: str) -> DataFrame:
    """A store's documents in eight equal shards."""
    return shard_documents(tables.read_table(spark, store, "documents"))
