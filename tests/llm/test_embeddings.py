"""Near-duplicate vectors against all pairs compared one by one."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from reelstats.llm import embeddings

SCHEMA = "vec_id bigint, embedding array<float>, component_id string"


def plain_groups(rows):
    """vec_id -> (links, component, kept) from the cosine of every pair."""
    usable = {
        i: np.array(v, np.float64)
        for i, v in rows
        if v and None not in v and np.isfinite(v).all() and np.any(v)
    }
    group, links = {i: i for i, _ in rows}, {i: 0 for i, _ in rows}
    for a, b in combinations(usable, 2):
        x, y = usable[a], usable[b]
        if len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.95:
            links[a] += 1
            links[b] += 1
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (links[i], group[i], group[i] == i) for i in group}


def made_up(size=24):
    """Families of vectors at growing distance, lone vectors and odd rows."""
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(12):
        base = draw.standard_normal(size)
        for k in range(14):
            rows.append(base + draw.standard_normal(size) * 0.03 * k)
    rows += list(draw.standard_normal((100, size)))
    rows += [rows[0]] * 3 + [rows[0] * 1e-30, rows[5] * 1e20, rows[5][:7], rows[5][:7] * 2]
    rows = [[float(np.float32(x)) for x in row] for row in rows]
    rows += [None, [], [0.0] * size, [-0.0] * size, [None, *rows[0][1:]], [float("nan"), *rows[0][1:]], [float("inf")] * size]
    return [(3 * i + 2**60, row) for i, row in enumerate(rows)]


def groups(spark, rows):
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(frame).collect()}


@pytest.mark.parametrize("tile", [512, 16])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rows = made_up()
    assert groups(spark, rows) == plain_groups(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(5, [1.0, 0.0], ""), (5, [1.0, 0.0], ""), (5, [0.0, 1.0], ""), (9, [0.0, 2.0], ""), (None, [1.0, 0.0], "")]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        map(str, [(5, 1, 5, True)] * 3 + [(9, 1, 5, False), (None, 0, None, True)])
    )


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rounding_never_changes_a_link():
    draw = np.random.default_rng(9)
    base = embeddings.unit_vectors(draw.standard_normal((40, 64)))
    near = embeddings.unit_vectors(np.repeat(base, 30, axis=0) + draw.standard_normal((1200, 64)) * 0.041)
    linked, again = embeddings.links_between(base, near)
    exact = np.einsum("ad,bd->ab", base, near) >= 0.95
    assert (linked == exact).all() and 100 < exact.sum() < 1100
    # Few of the 48,000 pairs are close enough to the threshold to be computed again.
    assert 0 < again < 1200


def test_more_vectors_take_more_planes_and_tables():
    few, many = embeddings.planes_and_tables(50_000), embeddings.planes_and_tables(10**9)
    assert few[0] < many[0] and few[1] < many[1] < 100
