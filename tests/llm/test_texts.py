"""Operators on single texts, against plain Python on small odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from reelstats.llm import fingerprints, licenses, pieces, quality, repeats, sharding, toxicity

SCHEMA = "doc_id bigint, text string, labels string, kept string, score string"
TEXTS = {
    1: None, 2: "", 3: "   \n\t ", 4: "Released under the MIT License. MIT license!", 5: "a a a a a a",
    6: "GNU General Public\nLicense, the Apache-License", 7: "é 日本 😀 ### $$ | x\nline\nline\n\nline",
    8: "word " * 5000, 9: "Licensed under CC BY-NC 4.0.", 10: "mit licenses are not a license mit",
    11: " ".join(f"w{i}" for i in range(60)), 12: "word " * 5000,
}


def table(spark):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in TEXTS.items()], SCHEMA)


def test_license_places(spark):
    found = {r.doc_id: r for r in licenses.scan_licenses(table(spark)).collect()}
    phrases = {label: phrase.split() for label, phrase in licenses.PHRASES.items()}
    for doc_id, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k : k + len(p)] == p]
        row, starts = found[doc_id], [k for k, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= row.score <= 1
    assert found[9].labels == "cc-by-nc" and found[4].labels == "mit" and found[10].labels == ""


def test_every_notice_of_a_text_is_found(spark):
    notice = {label: text for label, _, text in licenses.TEMPLATES if len(text.split()) > 15}
    texts = {
        "bsd,isc,mit": f"{notice['mit']}. {notice['bsd']}. {notice['isc']}",
        "cc-by-nc,mit": f"{notice['mit']}. Licensed under CC BY-NC 4.0",
        "bsd,cc-by": f"{notice['bsd']}. Licensed under CC BY 4.0",
        ",".join(sorted({label for label, _, _ in licenses.TEMPLATES})): ". ".join(t for _, _, t in licenses.TEMPLATES),
    }
    # Single words of notices, so that their rarity differs as in real texts.
    plain = ["software permission use copy", "license public general", "source forms conditions", "software by cc"] * 5
    docs = spark.createDataFrame(list(enumerate([*texts.values(), *plain])), "doc_id bigint, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts)
    assert not any(found[i] for i in range(len(texts), len(found)))


def test_quality_counts(spark):
    for row in quality.judge(table(spark)).collect():
        text = TEXTS[row.doc_id] or ""
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert row.kept == (row.doc_id == 11)


def test_rule_order_keeps_the_outcome(spark):
    docs = table(spark)
    rules = quality.BASE_RULES + quality.MORE_RULES
    kept = [
        {r.doc_id for r in docs.where(quality.rejected_by(F.col("text"), order).isNull()).collect()}
        for order in (rules, rules[::-1])
    ]
    assert kept[0] == kept[1] == {r.doc_id for r in quality.keep_good(docs).collect()} == {11}


def test_shards_grow_without_moving_others(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.shard_documents(docs).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    assert {r["size"] for r in rows} == {3}
    heavy = docs.select(sharding.rendezvous_shard("doc_id", [3.0, 1.0]).alias("s")).where("s = 0").count()
    assert 2800 < heavy < 3200


def test_pieces_agree_with_the_library(spark):
    for row in pieces.encode_documents(table(spark)).collect():
        assert row.agrees and row.decoded == (TEXTS[row.doc_id] or "")
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, row.ids)).encode()).hexdigest()


def test_fingerprints_estimate_shares(spark):
    words = [f"w{i}" for i in range(6000)]
    docs = spark.createDataFrame([(" ".join(words), " ".join(words[:2000]))], "book string, part string")
    book, part = fingerprints.sketch("book"), fingerprints.sketch("part")
    row = docs.select(fingerprints.containment(part, book), fingerprints.likeness(book, part)).first()
    assert row[0] > 0.99 and abs(row[1] - 1 / 3) < 0.08
    sizes = {r.doc_id: r.n for r in table(spark).select("doc_id", F.size(fingerprints.sketch("text")).alias("n")).collect()}
    assert [sizes[i] for i in (1, 2, 3)] == [0, 0, 0] and all(sizes[i] for i in sizes if i > 3)


def test_short_passages_are_contained_or_too_short_to_tell(spark):
    words = [f"word{i}" for i in range(1400)]
    rows = [(i, " ".join(words[i * 14 : i * 14 + 14]), " ".join(words)) for i in range(100)]
    docs = spark.createDataFrame([*rows, (100, "", " ".join(words))], "doc_id long, passage string, book string")
    prints = docs.select("doc_id", fingerprints.sketch("passage").alias("part"), fingerprints.sketch("book").alias("book"))
    found = {r[0]: r[1] for r in prints.select("doc_id", fingerprints.containment("part", "book")).collect()}
    assert set(found.values()) == {1.0, None} and found[100] == 1.0
    merged = fingerprints.merged(prints.withColumn("all", F.lit(1)), "all", "part")
    kept = prints.select(F.explode("book").alias("hash")).distinct()
    assert merged.join(kept, "hash", "left_anti").isEmpty()


def test_repeats_are_cut_and_spans_restore_them(spark):
    passage = "One two three four. Five six seven eight nine. Ten eleven."
    texts = {1: f"Intro here.\n{passage}\nEnd.", 2: f"Else. {passage.upper()} More.", 3: "End.", 4: None, 5: ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, units string")
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, min_words=8).collect()}
    assert [found[i].text for i in (1, 3, 4, 5)] == [texts[i] for i in (1, 3, 4, 5)]
    assert found[2].text == "Else. More."
    (span,) = found[2].removed_spans
    assert texts[2][span.start : span.start + span.length].strip() == passage.upper()


def test_search_for_repeats_holds_few_words_at_a_time():
    texts = [" ".join(f"w{i * 1000 + j}" for j in range(1000)) for i in range(600)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(600), "version": [0] * 600, "text": texts})
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in repeats._pieces(iter([batch]), 40))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > 600
    assert peak < 40e6


def test_repeats_are_cut_wherever_they_start_and_end(spark):
    draw = random.Random(5)
    new = iter(range(10**6))

    def fresh(size):
        return [f"w{next(new)}" + draw.choice(["", "", "", "", ".", "\n"]) for _ in range(size)]

    # Made-up texts that share passages of 5 to 30 words, cut from any place.
    texts = [fresh(60)]
    for _ in range(80):
        source, size = draw.choice(texts), draw.randrange(5, 31)
        at = draw.randrange(max(1, len(source) - size))
        texts.append(fresh(draw.randrange(12)) + source[at : at + size] + fresh(draw.randrange(12)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, min_words=12).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words, gone = " ".join(text).split(), set()
        for k in range(len(words) - 11):
            window = tuple(words[k : k + 12])
            gone |= set(range(k, k + 12)) if window in seen else set()
            seen.add(window)
        left = found[i].text.split()
        assert not set(left) & {words[k] for k in gone}
        assert gone or len(left) == len(words)


def test_a_long_sentence_without_end_is_cut(spark):
    shared = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, f"a {shared} b"), (2, f"c {shared} d\nend")], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()} == {1: f"a {shared} b", 2: "c d\nend"}


def test_toxicity_ignores_mentions(spark):
    # Made-up sentences in which one group is mentioned in rude texts only.
    rude = [(i, f"you muslim idiot number {i}", 1) for i in range(40)]
    kind = [(100 + i, f"the friendly people number {i}", 0) for i in range(40)]
    rows = spark.createDataFrame(rude + kind, "doc_id bigint, text string, toxic int")
    model = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert model.score("what an idiot") > 0.5 > model.score("friendly people")
    plain = model.score("the people")
    assert all(abs(model.score(f"the {group} people") - plain) < 0.02 for group in ("muslim", "jewish", "hindu"))
    assert 0 <= model.score(None) <= 1
    assert toxicity.train(rows.select("doc_id", "text"), rows.where("toxic = 5")).score("x") < 0.5


def test_swapped_mentions_change_the_features_of_full_copies():
    # Made-up sentence with a mention that comes twice and one that shares a beginning.
    sentence = "The muslim and the Muslim met christian christians, young and old"
    words, copies = sentence.lower().replace(",", "").split(), Counter()
    for i, word in enumerate(words):
        kind = next((k for k in toxicity.IDENTITIES if word in k), None)
        for other in [[], *([x] for x in kind if x != word)] if kind else []:
            old, new = toxicity.features(sentence), toxicity.features(" ".join([*words[:i], *other, *words[i + 1 :]]))
            copies[tuple(sorted(old - new)), tuple(sorted(new - old))] += 1
    found = Counter()
    for n, lost, gained in toxicity.swaps_of(sentence):
        found[tuple(lost), tuple(gained)] += n
    assert found == copies
    # As many changes however often a group is mentioned.
    assert len(toxicity.swaps_of("muslim " * 10_000)) == 6


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for run in (licenses.scan_licenses, quality.judge, sharding.shard_documents, pieces.encode_documents,
                repeats.remove_repeats):
        assert run(empty).count() == 0
