"""Tag normalisation on both paths (ASCII in the JVM, the rest in a pandas
UDF) agrees with the plain definition."""

from __future__ import annotations

from reelstats.functions.tags import normalize_tag_text, with_normalized_tag

# Made-up tags for the test, covering case, spacing and Unicode forms.
TAGS = [
    "Sci-Fi",
    "  sci-fi  ",
    "SCI\tFI",
    "a\x1cb",
    "line\nbreak",
    "",
    "   ",
    None,
    "Cafe\u0301",  # e followed by a combining acute accent
    "CAFÉ",
    "Ｆｕｌｌ Ｗｉｄｔｈ",
    "ΟΔΥΣΣΕΥΣ",
    "İstanbul",
    " non-breaking ",
    "東京 物語",
    "mixed ÅNGSTRÖM  unit",
]


def test_normalisation_matches_definition(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TAGS)], "id INT, tag STRING")
    got = {r.id: r.norm for r in with_normalized_tag(df, "tag", "norm").collect()}
    for i, t in enumerate(TAGS):
        want = normalize_tag_text(t)
        assert got[i] == (want or None), (t, got[i], want)
    assert got[8] == got[9] == "café"
