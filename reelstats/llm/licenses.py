"""Finding licence notices in whole texts.

Templates of known notices are indexed by word: for each word, the templates and
positions that hold it. Each template has a mandatory key phrase, and the rarest
word of that phrase (by how many documents hold it) is its anchor: wherever the
anchor occurs, the template may start so many words before. Such a candidate
counts when the whole key phrase stands at its place, so no notice is missed,
however many a document holds. The score is the share of the template's words
found in place, weighted by rarity. Documents are compared with the templates where
they lie; only the number of documents per word is gathered from all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.words import alphanumeric_words
from reelstats.sources import tables, workspace

# Phrases that always label a document.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# Label, key phrase that must be present, and wording of common notices.
TEMPLATES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license",
     "it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted"),
    ("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc0", "cc0 1 0", "cc0 1 0 universal public domain dedication"),
    ("unlicense", "unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
]

# Words that say nothing about a licence on their own.
COMMON = "0 1 2 3 4 a and any are as by for in into is it of or that the this to use v with".split()


def _places(notice: str, key: str) -> tuple[list[str], int, int]:
    """The words of a notice, and where its key phrase starts and ends."""
    words, phrase = notice.split(), key.split()
    first = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
    return words, first, first + len(phrase)


def _phrase_starts(words: str) -> Column:
    """Every place where a phrase stands, as structs (label, start)."""

    def places(label: str, phrase: list[str]) -> Column:
        found = F.transform(
            words, lambda w, i: F.when((w == phrase[0]) & F.forall(
                F.array(*(F.struct(F.lit(k).alias("k"), F.lit(p).alias("p")) for k, p in enumerate(phrase))),
                lambda x: F.coalesce(F.get(words, i + x["k"]) == x["p"], F.lit(False)),
            ), i)
        )
        return F.transform(F.array_compact(found), lambda i: F.struct(F.lit(label).alias("label"), i.alias("start")))

    return F.concat(*(places(label, phrase.split()) for label, phrase in PHRASES.items()))


def _look_up(docs: DataFrame) -> DataFrame:
    """Per document its number of words, phrase places, and licence words with
    their positions (only where a telling licence word occurs)."""
    vocabulary = sorted({word for _, _, notice in TEMPLATES for word in notice.split()})
    telling = [w for w in vocabulary if w not in COMMON]
    split = docs.select("doc_id", alphanumeric_words(F.col("text")).alias("_words"))
    marked = split.withColumn("_any", F.arrays_overlap("_words", F.array(*map(F.lit, telling))))
    hits = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda i: F.get("_words", i).isin(vocabulary)),
        lambda i: F.struct(F.get("_words", i).alias("word"), i.alias("at")),
    )
    return marked.select(
        "doc_id",
        F.size("_words").cast("bigint").alias("n_words"),
        F.when(F.col("_any"), _phrase_starts("_words")).alias("_base"),
        F.when(F.col("_any"), hits).alias("_hits"),
    )


def _templates(rarity: dict[str, float]) -> Column:
    """The templates as structs, each with its anchor: the rarest word of its key
    phrase. Templates whose key phrase holds a word that no document has are left
    out. ``rarity`` has an entry per word that occurs."""
    found = []
    for label, key, notice in TEMPLATES:
        words, first, last = _places(notice, key)
        if not all(word in rarity for word in words[first:last]):
            continue
        anchor = max(range(first, last), key=lambda i: (rarity[words[i]], words[i], i))
        weights = [rarity.get(word, 1.0) for word in words]
        parts = {
            "label": F.lit(label), "anchor": F.lit(words[anchor]), "position": F.lit(anchor), "first": F.lit(first),
            "last": F.lit(last), "words": F.lit(words), "weights": F.lit(weights), "total": F.lit(sum(weights)),
        }
        found.append(F.struct(*(value.alias(name) for name, value in parts.items())))
    return F.array(*found)


def _notices(hits: str, templates: Column) -> Column:
    """Every notice whose key phrase stands in the text, as structs (label, share),
    from the licence words of the text in order.

    The words around an anchor are its neighbours in ``hits``, so a notice is
    compared with at most as many of them as it has words.
    """

    def aligned(i: Column, template: Column) -> Column:
        start = F.get(hits, i)["at"] - template["position"]
        near = F.slice(hits, F.greatest(i - template["position"], F.lit(0)) + 1, F.size(template["words"]))
        in_place = F.filter(near, lambda hit: F.get(template["words"], hit["at"] - start) == hit["word"])
        places = F.transform(in_place, lambda hit: hit["at"] - start)
        mandatory = F.filter(places, lambda k: (k >= template["first"]) & (k < template["last"]))
        share = F.aggregate(places, F.lit(0.0), lambda total, k: total + F.get(template["weights"], k)) / template["total"]
        return F.struct(
            template["label"].alias("label"),
            F.when(F.size(mandatory) == template["last"] - template["first"], share).alias("share"),
        )

    def around(i: Column) -> Column:
        own = F.filter(templates, lambda template: template["anchor"] == F.get(hits, i)["word"])
        return F.transform(own, lambda template: aligned(i, template))

    candidates = F.flatten(F.transform(F.sequence(F.lit(0), F.size(hits) - 1), around))
    return F.filter(candidates, lambda notice: notice["share"].isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score for every row.

    ``n_base`` counts all places of the fixed phrases and first_word and
    last_word are their smallest and largest start, from 0 (null without one).
    Labels are distinct, sorted and comma-joined, empty without any. ``score``
    is the best template's share of words in place; 0 without a licence word,
    and at least 0.5 with a fixed phrase. A null text has no words. Repeated
    doc_ids are scanned separately; other columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{workspace.new_run_folder(spark, 'licenses')}/words"
    _look_up(docs).write.parquet(path)
    found = spark.read.parquet(path)
    # One row per word of the templates that occurs.
    holders = (
        found.select(F.explode(F.array_distinct(F.transform("_hits", lambda hit: hit["word"]))).alias("word"))
        .groupBy("word").count().collect()
    )
    rows = found.count()
    rarity = {row["word"]: math.log((rows + 1) / row["count"]) for row in holders}
    none = F.array().cast("array<string>")
    notices = F.when(F.size("_hits") > 0, _notices("_hits", _templates(rarity))) if rarity else F.lit(None)
    notices = F.coalesce(notices, F.array().cast("array<struct<label: string, share: double>>"))
    base = found.withColumns({
        "_starts": F.coalesce(F.col("_base")["start"], F.array().cast("array<int>")),
        "_own": F.coalesce(F.array_distinct(F.col("_base")["label"]), none),
        "_notices": notices,
    }).withColumns({
        "_labels": F.transform(F.filter("_notices", lambda notice: notice["share"] >= 0.5), lambda notice: notice["label"]),
        "_score": F.array_max(F.transform("_notices", lambda notice: notice["share"])),
    })
    has_base = F.size("_starts") > 0
    return base.select(
        "doc_id",
        "n_words",
        F.size("_starts").cast("bigint").alias("n_base"),
        F.array_min("_starts").cast("bigint").alias("first_word"),
        F.array_max("_starts").cast("bigint").alias("last_word"),
        F.array_join(F.sort_array("_own"), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("_own", "_labels")), ",").alias("labels"),
        F.greatest(F.coalesce("_score", F.lit(0.0)), F.when(has_base, 0.5).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, store: str) -> DataFrame:
    """Licence notices in a store's documents."""
    return scan_licenses(tables.read_table(spark, store, "documents"))
