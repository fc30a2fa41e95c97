"""Tags that differ by one character, against all pairs compared one by one."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from reelstats.functions.tags import normalize_tag_text
from reelstats.plans import tag_stats
from reelstats.sources import tables


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_variants(tags):
    uses = Counter(filter(None, map(normalize_tag_text, tags)))
    pairs = combinations(sorted(uses, key=str.encode), 2)
    return {(a, b, uses[a], uses[b]) for a, b in pairs if one_edit(a, b)}


def variants(spark, tags):
    frame = spark.createDataFrame([(1, None, t, None) for t in tags], tables.SCHEMAS[tables.TAGS])
    rows = list(map(tuple, tag_stats.spelling_variants(frame).collect()))
    assert len(rows) == len(set(rows))
    return set(rows)


def test_variants_of_the_store(spark, sf0001):
    tags = [r.tag for r in tables.tags(spark, sf0001).select("tag").collect()]
    assert set(map(tuple, tag_stats.tag_spelling_variants(spark, sf0001).collect())) == plain_variants(tags)


@pytest.mark.parametrize("short", [64, 6])
def test_variants_of_made_up_tags(spark, monkeypatch, short):
    """Edits at every place, with lengths on both sides of the limit for short tags."""
    monkeypatch.setattr(tag_stats, "SHORT_TAG", short)
    draw = random.Random(8)
    tags = ["sci fi", "Sci-Fi ", "sci-fi", "form", "from", "a", "b", "ab", "", " ", None, "é", "éa", "😀x", "😀"]
    for length in [3, short - 1, short, short + 1, short + 2, 3 * short]:
        base = "".join(draw.choices("abcdé", k=length))
        tags.append(base)
        for place in range(0, length, max(1, length // 7)):
            tags += [base[:place] + base[place + 1 :], base[:place] + "x" + base[place:], base[:place] + "y" + base[place + 1 :]]
    assert variants(spark, tags) == plain_variants(tags)
