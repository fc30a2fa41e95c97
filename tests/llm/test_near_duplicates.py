"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

import corpus_pipeline
from reelstats.llm import near_duplicates
from reelstats.llm.near_duplicates import near_duplicate_groups, parity, sketch
from reelstats.llm.shingles import shingle_set


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    sets = {i: plain_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), g, i == g) for i, g in group.items()}


def test_groups_match_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(draw.choices(words, k=60))
    texts = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE", 5: "a b c d", 6: "a b c d e"}
    for family in range(12):
        base = draw.choices(words, k=draw.choice([8, 40, 150]))
        for copy in range(8):
            edited = list(base)
            for _ in range(copy):
                edited[draw.randrange(len(edited))] = draw.choice(words)
            texts[100 + 10 * family + copy] = " ".join(edited) + (" " + passage if family % 3 == 0 else "")
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert found == plain_groups(texts)


def test_a_large_group_is_compared_with_outsiders_only(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_ROWS", 50)
    bits = ", ".join(f"0L AS {c}" for c in near_duplicates._BITS)
    keys = spark.range(302).selectExpr(
        "7L AS band", "id AS doc_id", "9L AS n_shingles", "greatest(id, 299) AS `group`", *bits.split(", ")
    )
    outsiders, rows = near_duplicates._sides(keys)
    compared = outsiders.join(rows, ["band", "part"])
    assert compared.count() == 2 * 302
    kept = compared.where("group_b = largest OR group_a < group_b").select("doc_id_a", "doc_id_b").collect()
    assert sorted(map(sorted, kept)) == sorted([[i, k] for k in (300, 301) for i in range(300)] + [[300, 301]])
    assert rows.groupBy("part").count().where("count > 100").count() == 0


def test_rows_stored_twice_are_kept_once(spark):
    rows = [(1, "some text", "a"), (1, "some text", "a"), (2, "another one", "b"), (3, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, url string")
    assert sorted(map(tuple, corpus_pipeline.one_of_each_group(spark, docs, "").collect())) == rows[1:]


def test_large_missing_and_repeated_ids(spark):
    large = 2**60 + 1
    rows = [(large, "one two three"), (large + 2, "One two three"), (None, "one two three"), (4, "a b c"), (4, "x y z"), (5, "x y z")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (large, 1, large, True), (large + 2, 1, large, False), (None, 1, None, True),
        (4, 1, 4, True), (4, 1, 4, True), (5, 1, 4, False),
    ]))


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_sketches_fill_and_estimate_similarity():
    words = [f"w{i}" for i in range(400)]
    a, b = shingle_set(" ".join(words[:300])), shingle_set(" ".join(words[60:360]))
    assert (sketch(shingle_set("only three words")) != np.uint64(2**64 - 1)).all()
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((sketch(a) == sketch(b)).mean() - true) < 0.15


def test_parity_never_differs_more_than_the_sets():
    draw = np.random.default_rng(5)
    for size, other in [(1, 1), (30, 40), (150, 140), (4000, 3000)]:
        shared = draw.integers(0, 2**63, size // 2, dtype=np.uint64)
        a, b = (np.union1d(shared, draw.integers(0, 2**63, n - n // 2, dtype=np.uint64)) for n in (size, other))
        apart = sum(((x ^ y) % 2**64).bit_count() for x, y in zip(parity(a), parity(b), strict=True))
        assert apart <= len(np.setxor1d(a, b))
