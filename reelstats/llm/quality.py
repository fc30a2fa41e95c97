"""Quality rules applied as a short-circuit cascade.

Every rule is a condition on a document's text that rejects it. A document is
out at the first rule that rejects it, and later rules are not evaluated, so
their order changes the cost and never the outcome. The order comes from a
sample: how long each rule takes and how many documents it rejects; rules that
reject most per second go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.words import let, split_words, window_hashes
from reelstats.sources import tables, workspace

SAMPLE = 1000


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text,
    first occurrences included. Windows are told apart by 64-bit hashes."""

    def starts(windows: Column) -> Column:
        """Where the repeated windows start, in order."""
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))

        def repeated(all_: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(all_, i)["hash"] == x["hash"], F.lit(False))
            return F.filter(all_, lambda x, i: same(x, i + 1) | same(x, i - 1))

        return F.sort_array(F.transform(let(ordered, repeated), lambda x: x["start"]))

    def covered(found: Column) -> Column:
        """Each window covers three words, less those the next one covers."""
        new = F.transform(found, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(found, i + 1) - s, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    return let(
        window_hashes(words, 3),
        lambda windows: F.when(F.size(windows) == F.size(F.array_distinct(windows)), 0).otherwise(
            let(starts(windows), covered)
        ),
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words of the whole text; a null text has none of them."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_words", split_words(text)).withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": symbol_count(text).cast("bigint"),
        "n_dup_lines": duplicate_lines(text).cast("bigint"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("bigint"),
    }).drop("_words")


def _few_words(text: Column) -> Column:
    return F.size(split_words(text)) < 50


def _repetitive(text: Column) -> Column:
    return let(split_words(text), lambda words: 100 * repeated_words(words) > 50 * F.size(words))


def _symbol_heavy(text: Column) -> Column:
    return 100 * symbol_count(text) > 25 * F.size(split_words(text))


def _repeated_lines(text: Column) -> Column:
    return 100 * duplicate_lines(text) > 60 * F.size(F.split(text, "\n"))


def _odd_word_length(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: ~F.char_length(F.array_join(words, "")).between(2 * F.size(words), 25 * F.size(words)),
    )


def _undecodable(text: Column) -> Column:
    # U+FFFD stands for bytes that were not text.
    return 50 * F.regexp_count(text, F.lit("�")) > F.char_length(text)


Rule = tuple[str, Callable[[Column], Column]]
BASE_RULES: tuple[Rule, ...] = (("few_words", _few_words), ("repetitive", _repetitive))
MORE_RULES: tuple[Rule, ...] = (
    ("symbol_heavy", _symbol_heavy),
    ("repeated_lines", _repeated_lines),
    ("odd_word_length", _odd_word_length),
    ("undecodable", _undecodable),
)


def order_rules(docs: DataFrame, rules: Iterable[Rule], sample: int = SAMPLE) -> list[Rule]:
    """``rules`` by rejections per second, measured on about ``sample`` rows.
    The sample decides the order only; every rule sees every document."""
    rules = list(rules)
    rows = docs.count()
    path = f"{workspace.new_run_folder(docs.sparkSession, 'quality')}/sample"
    docs.select("text").sample(min(1.0, sample / max(1, rows)), seed=7).write.parquet(path)
    text = F.coalesce("text", F.lit(""))
    worth = {}
    for name, rule in rules:
        counted = docs.sparkSession.read.parquet(path).agg(F.count_if(rule(text)), F.count("*"))
        counted.collect()  # compiles the rule
        began = time.perf_counter()
        rejected, seen = counted.first()
        # One rejection more than seen keeps rare but cheap rules in order.
        worth[name] = (rejected + 1) / (seen + 2) / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule[0]])


def rejected_by(text: Column, rules: Iterable[Rule]) -> Column:
    """The first rule that rejects the text, or null. A null text counts as
    empty."""
    full = F.coalesce(text, F.lit(""))
    return F.coalesce(*(F.when(rule(full), name) for name, rule in rules), F.lit(None).cast("string"))


def keep_good(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    return docs.where(rejected_by(F.col("text"), order_rules(docs, BASE_RULES + MORE_RULES, sample)).isNull())


def judge(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, rejected_by for every row.

    The counts already settle the base rules, so the cascade runs the other
    rules, on documents that passed those. Null and empty texts fail. Other
    columns are ignored and an empty table gives an empty result.
    """
    rules = order_rules(docs, MORE_RULES, sample)
    counted = with_counts(docs.select("doc_id", "text"))
    base = F.when(F.col("n_words") < 50, "few_words").when(
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"), "repetitive"
    )
    judged = counted.withColumn("_base", base).withColumn(
        "rejected_by", F.coalesce("_base", rejected_by(F.col("text"), rules))
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("_base").isNotNull().alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Counts and verdicts for a store's documents."""
    return judge(tables.read_table(spark, store, "documents"))
