"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept. Stages are written as
Parquet and read again, so a lost executor costs no more than the stage at hand.
Every run starts anew, in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import near_duplicates, packing, quality, repeats, toxicity
from reelstats.sources import tables, workspace


def without_toxic(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Drop the documents that a classifier trained on the store's labels calls
    toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_on_store(spark, store, docs))


def of_good_quality(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, and one row of
    those that are stored more than once (same doc_id and text)."""
    copies = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Cut passages that an earlier document holds already."""
    cut = repeats.remove_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, store: str) -> DataFrame:
    """All stages over a store's documents; the packed pieces."""
    docs = tables.read_table(spark, store, "documents")
    folder = workspace.new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, store).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
