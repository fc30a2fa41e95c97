"""Only the true end of a text counts as its end, also before a line break."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.functions import text
from reelstats.functions.tags import ASCII_ONLY


def test_ascii_tags_may_not_end_in_other_breaks(spark):
    values = spark.createDataFrame([("a",), ("a\u0085",), ("a\u2028",), ("a\u2029",)], "v string")
    assert [r[0] for r in values.select(F.col("v").rlike(ASCII_ONLY)).collect()] == [True, False, False, False]


def test_commas_before_a_final_carriage_return_stay(spark):
    line = spark.createDataFrame([("1,2,,\r",)], "v string")
    assert line.select(F.size(text.csv_fields(F.col("v")))).first()[0] == 4
