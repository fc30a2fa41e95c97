"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from reelstats.operators.components import component_roots


def test_long_chain_is_one_component(spark):
    order = list(range(1500))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "src bigint, dst bigint")
    found = component_roots(edges).collect()
    assert len(found) == 1500
    assert {row.component for row in found} == {0}


def test_no_links(spark):
    assert component_roots(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0
