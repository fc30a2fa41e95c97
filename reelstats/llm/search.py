"""Ranked search: the documents that match each query text best.

A document's score is the sum, over the words of the query, of the word's weight
(rare words weigh more) times a saturating function of how often the document
holds it for its length. Everything but the weight's logarithm is computed in
64-bit integers, so scores are exact and do not depend on the order of additions.

1. One pass over the texts keeps, for every document, its length and how often it
   holds each word of the queries. Document counts and lengths come from this.
2. Every task scores its own documents, word by word, the rarest first. A word
   opens an accumulator for each document that holds it, until the most that all
   remaining words could add is less than the k-th best score so far: a document
   without an accumulator can then no longer be among the best. Documents that
   have one are still updated with every remaining word.
3. The best documents of all tasks are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.sources import tables, workspace

BEST = 10
# Characters of query text whose words are looked up in one pass over the documents.
PASS_CHARS = 2_000_000

# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


@dataclass
class Query:
    """One query: its id, the numbers of its words and how often it holds each."""

    item_id: int | None
    words: np.ndarray
    times: np.ndarray


def _indexer(numbers: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, times, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = words_of(text.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                held.extend(found.keys())
                times.extend(found.values())
                ends.append(len(held))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(held, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int64())),
                ],
                names=["doc_id", "n_words", "words", "times"],
            )

    return index


class Postings:
    """The documents of one batch by the words that they hold."""

    def __init__(self, batch: pa.RecordBatch, documents: int, total_words: int):
        lengths = batch.column("n_words").to_numpy()
        held = batch.column("words")
        words = held.flatten().to_numpy()
        times = batch.column("times").flatten().to_numpy()
        owner = np.repeat(np.arange(len(batch)), held.value_lengths().to_numpy())
        norm = 25 + 75 * lengths * documents // total_words
        worth = 1_000_000_000 * times // (1000 * times + 8 * norm[owner])
        order = np.argsort(words, kind="stable")
        self.size = len(batch)
        self.owner, self.worth = owner[order], worth[order]
        self.words, self.starts = np.unique(words[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        self.most = np.maximum.reduceat(self.worth, self.starts) if len(order) else self.worth

    def best(self, query: Query, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the documents that may be among the ``k`` best
        of the query, where ``k`` documents elsewhere reach at least ``least``."""
        here = np.searchsorted(self.words, query.words)
        here = np.minimum(here, len(self.words) - 1)
        present = self.words[here] == query.words
        here, weight = here[present], (weights[query.words] * query.times)[present]
        order = np.argsort(-weights[self.words[here]], kind="stable")
        here, weight = here[order], weight[order]
        gains = weight * self.most[here]
        remaining = np.append(np.cumsum(gains[::-1])[::-1], 0)
        scores = np.zeros(self.size, np.int64)
        opening, reached = True, 0
        for i, place in enumerate(here):
            # The k-th best score can exceed what remains only if the best can.
            if opening and remaining[i] < max(reached, least):
                opening = remaining[i] >= max(least, _kth(scores, k))
            found = slice(self.starts[place], self.ends[place])
            documents, gained = self.owner[found], weight[i] * self.worth[found]
            if not opening:
                open_already = scores[documents] > 0
                documents, gained = documents[open_already], gained[open_already]
            scores[documents] += gained
            reached += gains[i]
        good = np.flatnonzero(scores >= max(1, least, _kth(scores, k)))
        return good, scores[good]


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _scorer(
    queries: list[Query], weights: np.ndarray, documents: int, total_words: int, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best of this task so far, per query: (-score, id is null, id).
        kept: list[list[tuple[int, bool, int]]] = [[] for _ in queries]
        for batch in batches:
            postings = Postings(batch, documents, total_words)
            if not len(postings.words):
                continue
            ids = batch.column("doc_id")
            for number, query in enumerate(queries):
                best = kept[number]
                places, scores = postings.best(query, weights, k, -best[-1][0] if len(best) == k else 0)
                if len(places):
                    new = zip(ids.take(pa.array(places)).to_pylist(), scores.tolist(), strict=True)
                    best.extend((-score, doc is None, doc or 0) for doc, score in new)
                    kept[number] = sorted(best)[:k]
        rows = [
            (number, queries[number].item_id, None if null else doc, -score)
            for number, best in enumerate(kept)
            for score, null, doc in best
        ]
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), pa.int64()) for c in columns], names=["query", "item_id", "doc_id", "score"]
        )

    return score


def _one_pass(docs: DataFrame, items: list, k: int, folder: str) -> DataFrame:
    """item_id, rank, doc_id, score for queries that fit into memory."""
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    queries = []
    for item in items:
        held = Counter(numbers.setdefault(word, len(numbers)) for word in words_of(item["text"]))
        queries.append(Query(item["item_id"], np.array(list(held), np.int64), np.array(list(held.values()), np.int64)))
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _indexer(numbers), "doc_id bigint, n_words bigint, words array<int>, times array<bigint>"
    ).where("n_words > 0").write.parquet(folder)
    index = spark.read.parquet(folder)

    documents, total_words = index.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    # At most one row per word of the queries at hand.
    holders = index.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    weights = np.zeros(len(numbers), np.int64)
    for row in holders:
        weights[row["word"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
    found = index.where("size(words) > 0").mapInArrow(
        _scorer([q for q in queries if len(q.words)], weights, documents, total_words, k),
        "query bigint, item_id bigint, doc_id bigint, score bigint",
    )
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: the ``k`` documents (doc_id, text)
    with the highest scores above 0 for the text of each item (item_id, text),
    equal scores by ascending doc_id.

    Null and blank texts match nothing and do not count as documents. Rows of
    ``docs`` are documents of their own, also if they repeat; a null doc_id comes
    last among equal scores. Texts stored under one item_id are one query of all
    their words, each repeated row taken once. Columns other than these are ignored, and
    empty tables give an empty result. Queries beyond PASS_CHARS characters take
    several passes over the documents.
    """
    run = workspace.new_run_folder(docs.sparkSession, "search")
    queries = (
        items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
        .groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    )
    passes = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    result = None
    for number in range(passes):
        some = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        ranked = _one_pass(docs, some, k, f"{run}/pass={number}")
        result = ranked if result is None else result.unionByName(ranked)
    return result


def benchmark_matches(spark: SparkSession, store: str) -> DataFrame:
    """The ten documents of a store that match each benchmark item best."""
    return best_documents(tables.read_table(spark, store, "documents"), tables.read_table(spark, store, "benchmark"))
