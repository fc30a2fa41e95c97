"""Conversation repair against every sequence of edits, cheapest first."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from reelstats.llm import conversations
from reelstats.llm.conversations import repair_conversations, transcript_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit int"


def plain_repair(rows):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and the repaired lines
    of one conversation, trying the edits in the order of (cost, audit)."""
    rows = sorted(((turn is not None, turn or 0, role or "", text or "") for turn, role, text in rows))
    faults, seen = [], set()
    for _, _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else ""
        faults.append(fault or ("truncated" if visible[-1] not in ".!?" else ""))
        seen.add((role, text))
    turns = {turn for known, turn, *_ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
            return gaps, *counts, illegal, cost, audit, "\n".join(lines)
        state = at, roles[-1:], not roles
        if state in done or not re.fullmatch(r"(s?(ua)*u?)?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(rows):
            _, _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                cost += faults[at] == "truncated"
                heapq.heappush(heap, (cost, audit + "K", at + 1, roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2, audit + "R", at + 1, roles + other[0], (*lines, f"{other}:{text}")))


def made_up(seed, count, longest):
    """Made-up turns with every kind of fault."""
    draw = random.Random(seed)
    rows = []
    for conv_id in range(count):
        for turn in range(draw.randrange(1, longest)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice([f"Line {draw.randrange(9)}.", f"So {turn}!", "Cut", "What?\n", "", " \t", None, "Ünd. "])
            row = (conv_id, draw.choice([turn, turn, turn + 3, None, 2**60 + turn]), role, text, 0)
            rows += [row] * draw.choice([1, 1, 1, 2, 4])
    return rows


@pytest.mark.parametrize(("seed", "count", "longest", "block"), [(1, 300, 9, 64), (2, 12, 60, 64), (3, 30, 40, 5)])
def test_repair_matches_every_sequence_of_edits(spark, monkeypatch, seed, count, longest, block):
    monkeypatch.setattr(conversations, "BLOCK_STEPS", block)
    rows = made_up(seed, count, longest)
    by_id = defaultdict(list)
    for conv_id, *row, _ in rows:
        by_id[conv_id].append(tuple(row))
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(6))
    digests = dict(map(tuple, transcript_digests(repair.turns).collect()))
    found = {r[0]: tuple(r)[1:] for r in repair.conversations.collect()}
    assert found.keys() == by_id.keys()
    for conv_id, turns in by_id.items():
        *expected, text = plain_repair(turns)
        assert found[conv_id] == tuple(expected), (conv_id, turns)
        assert digests.get(conv_id) == (hashlib.sha256(text.encode()).hexdigest() if text else None)


def test_a_long_conversation_is_dealt_over_tasks(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.", 0) for t in range(5000) if t != 2000]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    (found,) = repair.conversations.collect()
    assert tuple(found)[:7] == (1, 1, 0, 0, 0, 1, 2)
    assert found.audit == "K" * 2000 + "I" + "K" * 2999
    turns = repair.turns.orderBy("place").collect()
    assert [t.role for t in turns] == ["user", "assistant"] * 2500
    assert turns[2000].text == "" and turns[2001].text == "Line 2001."


def test_empty_table_and_missing_ids(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).conversations.count() == 0
    rows = [(None, 1, "user", "Hi.", 0), (None, 2, "assistant", "Hello.", 0)]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in repair.conversations.collect()] == [(None, 0, 0, 0, 0, 0, 0, "KK")]
