"""Packing tokenized documents into sequences of a fixed length.

Documents are cut only where they exceed a sequence. How pieces share
sequences is decided on the histogram of piece lengths, whose size is bounded by
the sequence length whatever the number of documents:

1. enumerate the patterns of up to three lengths that fill a sequence exactly;
2. fit non-negative repeat counts of the patterns to the histogram by least
   squares;
3. round the counts down and take them from the histogram;
4. pack the residual lengths best-fit, longest first.

The plan then says, for the k-th piece of each length, which sequence and
offset it gets, and pieces are numbered within their length by Spark.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from reelstats.sources import tables, workspace

CAPACITY = 1024
END = 2
# How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The text that the vocabulary reserves for the end of a document; its id follows those
# of the rank file. It keeps that id where it stands in a text.
SPECIAL = "<|endoftext|>"
# Longer runs of white space are encoded apart: matching them takes a stack as deep as
# they are long.
_LONG_SPACE = 10_000
_SPACES = regex.compile(rf"\p{{White_Space}}{{{_LONG_SPACE},}}")
_PIECES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}


@lru_cache(maxsize=1)
def _encodings(ranks: bytes):
    """The byte-level tokenizer of a rank file's content, for texts and for runs of
    white space."""
    import tiktoken

    lines = map(bytes.split, ranks.splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tuple(
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})
        for name, pattern in (("texts", PATTERN), ("spaces", r"\s+"))
    )


def _token_ids(ranks: bytes, text: str) -> list[int]:
    """The ids of a whole text."""
    encoding, spaces = _encodings(ranks)
    ids, done = [], 0
    for run in _SPACES.finditer(text) if len(text) >= _LONG_SPACE else ():
        # The last space before a word belongs to the word.
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode(text[done : run.start()], allowed_special="all")
        ids += spaces.encode_ordinary(text[run.start() : end])
        done = end
    return ids + encoding.encode(text[done:], allowed_special="all")


def token_pieces(
    docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end: int = END, with_ids: bool = False
) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 (and ids, if asked for).

    Each document's ids are followed by ``end``. Only documents longer than
    ``capacity`` are cut; their first piece takes the remainder, so every other
    piece fills a sequence. A null or empty text is the end id alone. Rows with a
    null or repeated doc_id are documents of their own.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema(_PIECES | ({"ids": pa.list_(pa.int64())} if with_ids else {}))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*_token_ids(ranks.value, text.as_py() or ""), end], "<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for k in range(len(edges) - 1):
                    part = ids[edges[k] : edges[k + 1]]
                    row = (doc_id, k, edges[k], len(part), zlib.crc32(part.tobytes()))
                    rows.append((*row, part.tolist()) if with_ids else row)
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema
            )

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return chosen.mapInArrow(pieces, from_arrow_schema(schema))


def exact_patterns(capacity: int) -> np.ndarray:
    """Rows of three lengths, longest first and padded with 0, that add up to
    ``capacity``."""
    b, c = np.meshgrid(np.arange(capacity // 2 + 1), np.arange(capacity // 3 + 1), indexing="ij")
    a = capacity - b - c
    fits = (a >= b) & (b >= c)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest, in least squares,
    to the histogram (index: length), by accelerated projected gradient."""
    size = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, x, size) for column in patterns.T)
        total[0] = 0
        return total

    # The step follows from the largest eigenvalue, found by power iteration.
    probe = np.ones(len(patterns))
    norm = 1.0
    for _ in range(20):
        image = used(probe)
        probe = sum(image[column] for column in patterns.T)
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        error = used(ahead) - histogram
        moved = np.maximum(0, ahead - sum(error[column] for column in patterns.T) / (1.05 * norm))
        after = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = moved + (momentum - 1) / after * (moved - x)
        x, momentum = moved, after
    return x


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences), using every piece
    of the histogram ``counts`` exactly once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns = exact_patterns(capacity)
    repeats = fit_repeats(patterns, left.astype(float))
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...], most: int) -> None:
        most = min(most, *(left[x] // lengths.count(x) for x in set(lengths)))
        if most > 0:
            plan.append((lengths, int(most)))
            for x in lengths:
                left[x] -= most

    # Rounded down, the fit never asks for more pieces than there are, and the
    # residual stays varied enough to pack tightly.
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 1:
            break
        take(tuple(int(x) for x in patterns[k] if x), int(repeats[k]))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit packing, longest first, of many equal pieces at a time."""
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        for room in range(length, capacity + 1):
            for lengths in list(by_room.get(room, ())) if count else ():
                same = by_room[room].pop(lengths)
                # Each of these sequences takes as many as fit, one after another.
                each = min(room // length, -(-count // same))
                full, rest = divmod(count, each)
                full = min(full, same)
                rest = min(rest, each) if full < same else 0
                for extra, times in ((each, full), (rest, 1 if rest else 0)):
                    if times:
                        grown, now = lengths + (length,) * extra, room - extra * length
                        by_room[now][grown] = by_room[now].get(grown, 0) + times
                untouched = same - full - (1 if rest else 0)
                if untouched:
                    by_room[room][lengths] = untouched
                count -= full * each + rest
                if not count:
                    break
        if count:
            each = capacity // length
            full, rest = divmod(count, each)
            for extra, times in ((each, full), (rest, 1 if rest else 0)):
                if times:
                    lengths, room = (length,) * extra, capacity - extra * length
                    by_room[room][lengths] = by_room[room].get(lengths, 0) + times
    return [item for group in by_room.values() for item in group.items()]


def _slots(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[str, np.ndarray]:
    """For each run of equal places: the key of its first piece (length, then
    number within the length), its first sequence and its offset."""
    given: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            rows.append((length, given[length], sequence, offset))
            given[length] += repeats
            offset += length
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 48) + table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def pack(pieces: DataFrame, capacity: int = CAPACITY, rows_per_block: int = 20_000) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``) and is read
    three times, so give it a stored table. Other columns are kept. An empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    blocks = max(1, sum(counts.values()) // rows_per_block)
    slots = spark.sparkContext.broadcast(_slots(plan_sequences(counts, capacity), capacity))

    # Number the pieces of each length from 0, block by block: no task holds
    # all pieces of a frequent length.
    blocked = pieces.select(
        F.struct(*pieces.columns).alias("row"), "doc_id", "piece", "length",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).alias("block"),
    )
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    numbered = (
        blocked.withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "block"])
        .withColumn("rank", F.col("rank") + F.col("first"))
    )

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = slots.value
        key = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64)
        at = np.searchsorted(table["key"], key, side="right") - 1
        return pd.DataFrame(
            {"sequence_id": table["sequence"][at] + key - table["key"][at], "offset": table["offset"][at]}
        )

    placed = numbered.select("row", place("length", "rank").alias("place"))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*(F.col(f"row.`{c}`") for c in kept), "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset, one row per piece. ``ranks_file``
    defaults to the byte-level vocabulary in the folder TOKENIZER_DIR."""
    spark = docs.sparkSession
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    run = workspace.new_run_folder(spark, "packing")
    token_pieces(docs, ranks_file, capacity).write.parquet(f"{run}/pieces")
    return pack(spark.read.parquet(f"{run}/pieces"), capacity)


def packed_documents(spark: SparkSession, store: str) -> DataFrame:
    """A store's documents packed into sequences of 1024 tokens."""
    return pack_documents(tables.read_table(spark, store, "documents"))
