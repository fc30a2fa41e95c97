"""Ranked search against every document scored one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from reelstats.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k=10):
    """Rows (item_id, rank, doc_id, score) by the formula, document by document."""
    held = [(doc_id, Counter(plain_words(text))) for doc_id, text in docs]
    held = [(doc_id, words) for doc_id, words in held if words]
    count, total = len(held), sum(sum(words.values()) for _, words in held)
    df = Counter(word for _, words in held for word in words)
    rows = set()
    for item_id, text in items:
        scored = []
        for doc_id, words in held:
            m = 100 - 75 + 75 * sum(words.values()) * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[word] + 1)))
                * (1000000000 * words[word] // (1000 * words[word] + 8 * m))
                for word in plain_words(text)
                if word in words
            )
            if score > 0:
                scored.append((-score, doc_id))
        rows |= {(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:k])}
    return rows


def ranking(spark, docs, items, partitions=5):
    documents = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, rank int")
    queries = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, doc_id string")
    return set(map(tuple, search.best_documents(documents.repartition(partitions), queries).collect()))


def made_up(seed, size):
    """Documents over few common and many rare words, with copies that tie."""
    draw = random.Random(seed)
    words = [f"W{i}" for i in range(300)] + ["Éclair", "naïve", "語", "x9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [" ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 200]))) for _ in range(size)]
    docs += docs[:40] * 2 + [None, "", " .,;", "\x00", "ß" * 3, "w1." * 5000]
    items = [" ".join(draw.choices(words, k=draw.choice([1, 3, 12, 30]))) for _ in range(25)]
    return list(enumerate(docs)), list(enumerate([*items, None, "", "unheard", "W1 w1 w1", "w0"]))


@pytest.mark.parametrize("seed", [1, 2])
def test_ranking_matches_plain_scores(spark, seed):
    docs, items = made_up(seed, 500)
    assert ranking(spark, docs, items) == plain_ranking(docs, items)


def test_several_passes_and_small_batches_change_nothing(spark, monkeypatch):
    docs, items = made_up(3, 300)
    monkeypatch.setattr(search, "PASS_CHARS", 400)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        assert ranking(spark, docs, items, 2) == plain_ranking(docs, items)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_null_and_repeated_ids(spark):
    docs = [(None, "red fox"), (7, "red fox"), (7, "red fox"), (2**60 + 1, "red fox"), (1, "blue hen")]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string")
    items = spark.createDataFrame([(3, "fox"), (3, "fox"), (3, "red"), (None, "hen")], "item_id bigint, text string")
    found = [tuple(r)[:3] for r in search.best_documents(documents, items).collect()]
    assert sorted(r for r in found if r[0]) == [(3, 1, 7), (3, 2, 7), (3, 3, 2**60 + 1), (3, 4, None)]
    assert [r for r in found if r[0] is None] == [(None, 1, 1)]


def test_empty_tables(spark):
    no_docs = spark.createDataFrame([], "doc_id bigint, text string")
    no_items = spark.createDataFrame([], "item_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id bigint, text string")
    assert search.best_documents(no_docs, items).count() == 0
    assert search.best_documents(docs, no_items).count() == 0
    assert search.best_documents(docs, items).count() == 1
