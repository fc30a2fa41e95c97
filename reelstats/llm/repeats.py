"""Removing passages that repeat across a collection.

Texts are compared as words, with case and white space ignored. A word is
repeated when it lies in ``min_words`` words in a row that stand earlier too (in
a document with a smaller doc_id, or further up in the same text), wherever they
start or end, or in a whole sentence or line that does. Repeated words go where
they reach ``min_words`` in a row, so shared short phrases and headings remain in
place.

Comparing the window of ``min_words`` words at every word would take a row per
word. Instead, windows next to each other that share their smallest part (by
hash) form one stretch. Equal windows have equal smallest parts, so only windows
of different stretches around the same part are left to compare one by one.

Texts are read in groups. What repeats within a group is known at once, so only
the first piece of each kind in a group is compared with other groups, and a
passage that stands in every text makes a row per group. Repeats within a group
are merged into one row for all the words they cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from reelstats.sources import tables, workspace

MIN_WORDS = 40
# Words that are hashed together, which bounds the memory of a task.
GROUP_WORDS = 125_000
_CUT = re.compile(r"(?<=\n)|(?<=[.!?])(?= )")
_PIECES = pa.schema({
    "doc_id": pa.int64(), "version": pa.int32(), "at": pa.int32(), "size": pa.int32(),
    "known": pa.bool_(), "stretch": pa.bool_(), "high": pa.int64(), "low": pa.int64(),
})
_word_hash = lru_cache(maxsize=20_000)(xxhash.xxh3_64_intdigest)
# Odd, so that it has an inverse modulo 2**64.
_FACTOR = 0x9E3779B97F4A7C13
_MIX = np.uint64(0xC2B2AE3D27D4EB4B)


def units(text: str) -> list[str]:
    """The lines of a text and the sentences in them; joined, they are the text."""
    return [unit for unit in _CUT.split(text) if unit]


class _Hashes:
    """64-bit hashes of any words in a row, from running sums."""

    def __init__(self, words: np.ndarray) -> None:
        def powers(of: int) -> np.ndarray:
            steps = np.full(len(words) + 1, of, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_FACTOR)[:-1], dtype=np.uint64)])
        self.back = powers(pow(_FACTOR, -1, 2**64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` values in a row, the place of the first smallest one."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        reach += step
    return at


class _Group:
    """The words of some texts, one text after the other."""

    def __init__(self, rows: list[tuple[int, int]], words: list[np.ndarray], ends: list[np.ndarray]) -> None:
        self.doc_id, self.version = np.array(rows, np.int64).T
        sizes = np.array([len(w) for w in words])
        self.first = np.cumsum(sizes) - sizes
        self.text = np.repeat(np.arange(len(rows)), sizes)
        self.words = np.concatenate(words)
        self.ends = np.concatenate([e + first for e, first in zip(ends, self.first, strict=True)])
        self.hashes = _Hashes(self.words)
        self.repeats = np.zeros(len(self.words) + 1, np.int64)

    def units(self, min_words: int) -> pd.DataFrame:
        """The units shorter than ``min_words``; stretches cover the others. One
        hash is enough here, as a chance match never reaches ``min_words``."""
        start = np.concatenate([[0], self.ends[:-1]])
        short = (self.ends > start) & (self.ends - start < min_words)
        start, end = start[short], self.ends[short]
        return self.new(start, end - start, False, np.zeros(len(start), np.uint64), self.hashes.of(start, end))

    def stretches(self, min_words: int) -> tuple[np.ndarray, ...]:
        """Where each stretch starts and ends (in windows), and the hashes of its
        smallest part and of all its words."""
        part = max(1, min_words // 2)
        at = np.arange(max(0, len(self.words) - min_words + 1))
        at = at[self.text[at] == self.text[at + min_words - 1]]
        if not len(at):
            return at, at, at.astype(np.uint64), at.astype(np.uint64)
        parts = np.arange(len(self.words) - part + 1)
        parts = self.hashes.of(parts, parts + part)
        parts = (parts ^ (parts >> np.uint64(32))) * _MIX
        smallest = _smallest(parts, min_words - part + 1)[at]
        edge = np.flatnonzero(np.diff(smallest)) + 1
        first = np.concatenate([[0], edge])
        start, end = at[first], at[np.append(edge, len(at)) - 1] + 1
        return start, end, parts[smallest[first]], self.hashes.of(start, end - 1 + min_words)

    def new(self, at: np.ndarray, size: np.ndarray, stretch: bool, high: np.ndarray, low: np.ndarray) -> pd.DataFrame:
        """A row for each piece that repeats none of this group. The others are
        noted for ``known``."""
        text = self.text[at]
        found = pd.DataFrame({
            "doc_id": self.doc_id[text], "version": self.version[text].astype(np.int32),
            "at": (at - self.first[text]).astype(np.int32), "size": size, "known": False, "stretch": stretch,
            "high": high.view(np.int64), "low": low.view(np.int64),
        })
        again = found.assign(text=text).duplicated(["text", "high", "low"])
        again |= found.groupby(["high", "low"], sort=False)["doc_id"].transform("min") != found["doc_id"]
        np.add.at(self.repeats, at[again], 1)
        np.add.at(self.repeats, (at + size)[again], -1)
        return found[~again]

    def known(self) -> pd.DataFrame:
        """A row for all words in a row that lie in repeats noted so far."""
        text = np.where(np.cumsum(self.repeats[:-1]) > 0, self.text, -1)
        edge = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
        start, end = edge[:-1], edge[1:]
        start, end = start[text[start] >= 0], end[text[start] >= 0]
        text = self.text[start]
        return pd.DataFrame({
            "doc_id": self.doc_id[text], "version": self.version[text].astype(np.int32),
            "at": (start - self.first[text]).astype(np.int32), "size": end - start, "known": True, "stretch": False,
            "high": 0, "low": 0,
        })


def _groups(batch: pa.RecordBatch) -> Iterator[_Group]:
    rows, words, ends, size = [], [], [], 0
    # One text at a time becomes a Python string, not the whole batch.
    for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"], strict=True):
        found, end = [], []
        for unit in units(text.as_py().lower()):
            found += unit.split()
            end.append(len(found))
        if not found:
            continue
        rows.append((doc_id.as_py(), version.as_py()))
        words.append(np.fromiter(map(_word_hash, found), np.uint64, len(found)))
        ends.append(np.array(end))
        size += len(found)
        if size >= GROUP_WORDS:
            yield _Group(rows, words, ends)
            rows, words, ends, size = [], [], [], 0
    if rows:
        yield _Group(rows, words, ends)


def _rows(found: pd.DataFrame) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(found, _PIECES, preserve_index=False)


def _pieces(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The units and the stretches of each text."""
    for batch in batches:
        for group in _groups(batch):
            yield _rows(group.units(min_words))
            start, end, part, whole = group.stretches(min_words)
            yield _rows(group.new(start, end - start - 1 + min_words, True, part, whole))
            yield _rows(group.known())


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The windows of the stretches whose hashes are listed in ``wanted``."""
    for batch in batches:
        wanted = batch["wanted"].flatten().to_numpy()
        for group in _groups(batch):
            start, end, part, whole = group.stretches(min_words)
            chosen = np.isin(whole.view(np.int64), wanted)
            start, size, part = start[chosen], (end - start)[chosen], part[chosen]
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            sizes = np.full(len(at), min_words)
            yield _rows(group.new(at, sizes, True, np.repeat(part, size), group.hashes.of(at, at + min_words)))
            yield _rows(group.known())


def _seen_before(pieces: DataFrame) -> DataFrame:
    """The pieces that stand earlier too."""
    first = F.min("doc_id").over(Window.partitionBy("high", "low"))
    other = pieces.where("NOT known").select("doc_id", "version", "at", "size", first.alias("first")).where("doc_id != first")
    return pieces.where("known").select("doc_id", "version", "at", "size").unionByName(other.drop("first"))


def cut_text(text: str | None, repeated: np.ndarray | None, min_words: int) -> tuple[str | None, list[dict]]:
    """The text without its repeated passages, and the removed spans (start and
    length in characters of the original). ``repeated`` holds places in words, each as
    where it starts and its size."""
    if text is None or repeated is None:
        return text, []
    words = [found.span() for found in re.finditer(r"\S+", text)]
    change = np.zeros(len(words) + 1, np.int64)
    at, size = np.reshape(repeated, (-1, 2)).T
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)))
    kept, spans, done = [], [], 0
    for first, end in edges.reshape(-1, 2).tolist():
        if end - first < min_words:
            continue
        # One of the gaps around the passage stays: the one with more line ends.
        before = words[first - 1][1] if first else 0
        after = words[end][0] if end < len(words) else len(text)
        start, stop = words[first][0], words[end - 1][1]
        if not first:
            start, stop = 0, after
        elif end < len(words) and text.count("\n", before, start) > text.count("\n", stop, after):
            stop = after
        else:
            start = before
        kept.append(text[done:start])
        spans.append({"start": start, "length": stop - start})
        done = stop
    return "".join([*kept, text[done:]]), spans


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and removed_spans:
    array of (start, length) in the original text.

    Every other column is kept as it is. Null and empty texts stay, and so do
    rows with a null doc_id. Rows that repeat a doc_id count as one document. A
    text made of repeats only becomes empty.
    """
    spark = docs.sparkSession
    rows = docs.select(  # apart from the caller's columns, whatever their names
        F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("version"), F.struct(*docs.columns).alias("row")
    )
    texts = rows.select("doc_id", "version", "row.text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    folder = workspace.new_run_folder(spark, "repeats")
    columns = from_arrow_schema(_PIECES)
    texts.mapInArrow(lambda batches: _pieces(batches, min_words), columns).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Stretches around the same part that differ may still share windows. One
    # document for each such stretch is enough: in the others it is a repeat.
    new = pieces.where("stretch AND NOT known")
    stretches = new.groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"))
    mixed = new.groupBy("high").agg(F.min("low").alias("a"), F.max("low").alias("b")).where("a != b")
    wanted = stretches.join(mixed, "high", "left_semi").groupBy("doc_id").agg(F.collect_set("low").alias("wanted"))
    texts.join(wanted, "doc_id").mapInArrow(
        lambda batches: _windows(batches, min_words), columns
    ).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")

    repeated = (
        _seen_before(pieces).unionByName(_seen_before(windows))
        .groupBy("doc_id", "version").agg(F.flatten(F.collect_list(F.array("at", "size"))).alias("pieces"))
    )

    @F.pandas_udf("text string, removed_spans array<struct<start: int, length: int>>")
    def cut(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [cut_text(t, u, min_words) for t, u in zip(text, found, strict=True)]
        return pd.DataFrame(rows, columns=["text", "removed_spans"])

    done = rows.join(repeated, ["doc_id", "version"], "left").select("row", cut("row.text", "pieces").alias("cut"))
    kept = [c for c in docs.columns if c != "removed_spans"]
    return done.select(*(F.col("cut.text" if c == "text" else f"row.`{c}`").alias(c) for c in kept), "cut.removed_spans")


def documents_without_repeats(spark: SparkSession, store: str) -> DataFrame:
    """doc_id, text, removed_spans for a store's documents."""
    return remove_repeats(tables.read_table(spark, store, "documents").select("doc_id", "text"))
