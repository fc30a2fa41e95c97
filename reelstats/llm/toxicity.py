"""A toxicity classifier that does not hold mentions of a group against a text.

A logistic regression over words and word beginnings. Labelled sentences that
mention a group are copied with the mention swapped for other groups of the same
kind or left out, and training penalises any difference between the scores of a sentence and
its copies, so that the mention itself earns no weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import tables

# Groups of interchangeable mentions; each list is one kind of identity.
IDENTITIES = (
    ("women", "men"),
    ("woman", "man"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("american", "mexican", "african", "european", "chinese", "indian", "arab"),
    ("young", "old"),
    ("disabled", "deaf", "blind"),
)
# Bounds of what is learned from: labelled documents of each class, features,
# and sentences with a mention.
PER_CLASS, FEATURES, SENTENCES = 4000, 1000, 2000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_KINDS = {term: [x for x in kind if x != term] for kind in IDENTITIES for term in kind}


def features(text: str | None) -> set[str]:
    """Distinct lower-cased words, and beginnings of 4 to 7 letters of longer
    ones (marked with ``*``)."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in range(4, 8)))


def swaps_of(sentence: str) -> list[tuple[int, list[str], list[str]]]:
    """What changes when a mention is replaced by each of its alternatives, or
    left out: how many mentions that holds for, and the features lost and gained."""
    words = Counter(_WORD.findall(sentence.lower()))
    holders = Counter(f for word in words for f in features(word))
    out = []
    for word in sorted(words.keys() & _KINDS.keys()):
        # Another mention of the same word keeps its features.
        gone = {f for f in features(word) if holders[f] == 1} if words[word] == 1 else set()
        for other in (None, *_KINDS[word]):
            new = features(other)
            out.append((words[word], sorted(gone - new), sorted(new - holders.keys())))
    return out


class Model:
    """Weights of features and a constant."""

    def __init__(self, weights: dict[str, float], constant: float) -> None:
        self.weights, self.constant = weights, constant

    def score(self, text: str | None) -> float:
        total = self.constant + sum(self.weights[f] for f in sorted(features(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(rows: np.ndarray, labels: np.ndarray, swaps: np.ndarray, ridge: float = 1e-4, fairness: float = 10.0,
        steps: int = 12) -> tuple[np.ndarray, float]:
    """Weights and constant for 0/1 ``rows``, both classes counting alike, by
    Newton's method. ``swaps`` holds feature differences between sentences and
    their copies; the mean square of their score differences is penalised by
    ``fairness``."""
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    penalty = np.diag([*[ridge] * (rows.shape[1] - 1), 1e-9])
    if len(swaps):
        swaps = np.hstack([swaps, np.zeros((len(swaps), 1))])
        penalty += fairness * swaps.T @ swaps / len(swaps)
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        score = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (share * (score - labels)) + penalty @ weights
        curve = np.sqrt(share * np.maximum(score * (1 - score), 1e-6)).astype(np.float32)[:, None] * rows
        move = np.linalg.solve(curve.T @ curve + penalty, slope)
        weights -= move * min(1, 5 / np.abs(move).max())
        if np.abs(move).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def _featured(texts: DataFrame) -> DataFrame:
    """toxic and the features of each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"], "found": [sorted(features(t)) for t in batch["text"]]
            })

    return texts.mapInPandas(run, "doc_id bigint, toxic int, found array<string>")


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, most: int = FEATURES) -> Model:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    At most ``per_class`` documents of each label are read, chosen by a hash of
    their id. Without labels every text scores 0.5 less a trace, so none is
    called toxic.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")
    )
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(per_class).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(per_class)
    )
    # At most twice per_class rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    try:
        featured = _featured(sample).persist()
        total, toxic = featured.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        if not 0 < toxic < total:
            return Model({}, -1e-6)
        counts = featured.select("toxic", F.explode("found").alias("feature")).groupBy("feature").agg(
            F.sum("toxic").alias("_toxic"), F.count("*").alias("_all")
        )
        rate, clean_rate = F.col("_toxic") / toxic, (F.col("_all") - F.col("_toxic")) / (total - toxic)
        strength = F.abs(rate - clean_rate) / F.sqrt((F.col("_all") + 5) / total)
        best = counts.where("_all >= 3").orderBy(F.desc(strength), "feature").limit(most).select("feature")
        names = sorted({row.feature for row in best.collect()} | _KINDS.keys())
        place = {name: i for i, name in enumerate(names)}
        vocabulary = F.array(*map(F.lit, names))
        found = featured.select("toxic", F.array_intersect("found", vocabulary).alias("found")).collect()
        swaps = _swaps(sample, place)
    finally:
        sample.unpersist()
        featured.unpersist()

    def matrix(sets: Iterable[Iterable[str]]) -> np.ndarray:
        sets = list(sets)
        out = np.zeros((len(sets), len(names)), np.float32)
        for i, some in enumerate(sets):
            out[i, [place[f] for f in some if f in place]] = 1
        return out

    weights, constant = fit(matrix(row.found for row in found), np.array([row.toxic for row in found]), swaps)
    return Model({name: float(w) for name, w in zip(names, weights, strict=True) if abs(w) > 1e-4}, constant)


def _swaps(sample: DataFrame, place: dict[str, int]) -> np.ndarray:
    """Feature differences between up to SENTENCES labelled sentences that mention
    a group and their copies. Equal ones make one row, scaled so that the mean
    square over all copies stays the same."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                s.strip() for text in batch["text"].dropna() for s in _SENTENCE.findall(text)
                if not _KINDS.keys().isdisjoint(_WORD.findall(s.lower()))
            ]
            swaps = [
                [{"n": n, "lost": [place[f] for f in lost if f in place], "gained": [place[f] for f in gained if f in place]}
                 for n, lost, gained in swaps_of(s)]
                for s in found
            ]
            yield pd.DataFrame({"sentence": found, "swaps": swaps}, dtype=object)

    found = sample.mapInPandas(run, "sentence string, swaps array<struct<n: int, lost: array<int>, gained: array<int>>>")
    # Only the hash of a sentence leaves its task, whatever its length.
    chosen = found.select(F.xxhash64("sentence").alias("order"), "swaps").orderBy("order", "swaps").limit(SENTENCES)
    swaps = [swap for row in chosen.collect() for swap in row.swaps]
    out, total = np.zeros((len(swaps), len(place)), np.float32), sum(swap.n for swap in swaps)
    for row, swap in zip(out, swaps, strict=True):
        row[swap.lost], row[swap.gained] = 1, -1
        row *= np.sqrt(swap.n * len(swaps) / total)
    return out


def toxicity(text: str | Column, model: Model) -> Column:
    """The score of a text, 0 to 1; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_on_store(spark: SparkSession, store: str, docs: DataFrame | None = None) -> Model:
    """A model from a store's labelled documents that are not held out."""
    docs = tables.read_table(spark, store, "documents") if docs is None else docs
    labels = tables.read_table(spark, store, "labels").select("doc_id", "toxic")
    return train(docs, labels.where(~held_out()))


def score_documents(spark: SparkSession, store: str) -> DataFrame:
    """doc_id, held_out, score, predicted for a store's documents."""
    docs = tables.read_table(spark, store, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity("text", train_on_store(spark, store, docs)))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents scored below 0.5, with their columns unchanged."""
    return docs.where(toxicity("text", model) < 0.5)
