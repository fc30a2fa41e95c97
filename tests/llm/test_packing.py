"""Packing: every token once, no overfull sequence, few sequences."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstats.llm import packing


@pytest.mark.parametrize("count", [0, 1, 7, 500, 50_000])
def test_plan_uses_every_piece_once(count):
    lengths = np.random.default_rng(count).integers(1, 1025, count)
    counts = Counter(lengths.tolist())
    used = Counter()
    plan = packing.plan_sequences(counts)
    for sequence, times in plan:
        assert sum(sequence) <= 1024 and times > 0
        for length in sequence:
            used[length] += times
    assert used == counts
    assert sum(times for _, times in plan) <= lengths.sum() / 1024 * 1.03 + 3


def test_documents_round_trip(spark):
    texts = {1: "Plain words. " * 1000, 2: None, 3: "", 4: "<|endoftext|> é 日本語 😀", 5: "x" * 3000, 6: "short",
             2**60 + 1: " " * 2_000_000, 2**60 + 3: "a" + "\n" * 30_000 + " b\u3000" + "\t " * 9_000 + "<|endoftext|>"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*texts.items(), (None, "no id")]], "doc_id bigint, text string, piece string")
    rows = packing.pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in [*texts.items(), (None, "no id")]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    for sequence in {r.sequence_id for r in rows}:
        places = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [p[0] for p in places] == np.cumsum([0, *(p[1] for p in places[:-1])]).tolist()
        assert sum(p[1] for p in places) <= 1024


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
