"""Repair of damaged conversations by the cheapest edits.

A conversation should be an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept (free), given the other role (2), deleted
(3) or inserted empty (2); blank and repeated turns must be deleted, and a turn
that is cut off and not deleted adds 1. Of equally cheap repairs, the one whose
edits spell the alphabetically first word is taken.

1. Equal turns are counted once, and each turn is marked if the same role said the
   same before in its conversation.
2. The turns are sorted over all tasks by conversation and turn. A task reads its
   share in order and searches each conversation depth first: a lower bound of what
   the remaining turns cost, the best repair so far, and the best way known to each
   position end every branch that cannot win.
3. Long conversations, and those on the border between two tasks, are cut into
   blocks. A block is searched for every state in which it can be entered and
   left, and the blocks of a conversation are joined by the same order of cost and
   spelling. So no task holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from reelstats.sources import workspace

BLOCK_STEPS = 64
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# What came last: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
_NEXT = (USER, USER, ASSISTANT, USER)
_INITIALS = " sua"
_ROLES = ("", "system", "user", "assistant")
_LEGAL_PAIRS = {"su", "ua", "au"}

_BLANK = re.compile(r"[\x20\x09-\x0D]*")
_ENDED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")


class Step(NamedTuple):
    """A turn that can stay, or ``times`` equal turns in a row that must go."""

    role: str
    text: str
    times: int
    fault: str

    @property
    def goes(self) -> bool:
        return self.fault in ("blank", "duplicate")


def steps_of(role: str, text: str, times: int, first: bool) -> list[Step]:
    """``times`` equal turns in a row; ``first`` if they are the first such ones."""
    if _BLANK.fullmatch(text):
        return [Step(role, "", times, "blank")]
    if not first:
        return [Step(role, "", times, "duplicate")]
    stays = Step(role, text, 1, "" if _ENDED.search(text) else "truncated")
    return [stays, Step(role, "", times - 1, "duplicate")] if times > 1 else [stays]


def _least_ahead(steps: Sequence[Step]) -> tuple[list[int], list[int]]:
    """For every position, what the steps from there on cost at least, and how many
    system turns they hold, each of which costs REROLE more once the start is over.

    Two users or two assistants in a row need an edit. An edit of a turn settles at most
    two such pairs and costs 2 or more, so every pair adds 1.
    """
    costs, systems, following = [0], [0], ""
    for step in reversed(steps):
        cost, system = costs[-1], systems[-1]
        if step.goes:
            cost += DELETE * step.times
        else:
            initial = step.role[:1]
            cost += CUT_OFF * (step.fault == "truncated")
            cost += (initial in ("u", "a") and initial == following) + REROLE * (initial not in ("s", "u", "a"))
            system += initial == "s"
            following = initial
        costs.append(cost)
        systems.append(system)
    return costs[::-1], systems[::-1]


def cheapest_edits(steps: Sequence[Step], entry: int = START, exits: Sequence[int] = COMPLETE) -> tuple[int, str] | None:
    """The cost and the initials of the cheapest edits (Keep, Rerole, Delete,
    Insert) that lead from the state ``entry`` to one of ``exits``; None if no
    edits do."""
    ahead, systems = _least_ahead(steps)
    best: tuple[int, str] | None = None
    # The best way known to each position and state. A worse way there cannot end
    # better: equally expensive ways never begin with one another.
    known: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, entry, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        least = cost + ahead[at] + (REROLE * systems[at] if state != START else 0)
        if best and (least, audit) > (best[0], best[1][: len(audit)]):
            continue
        if (cost, audit) >= known.get((at, state), (cost + 1, "")):
            continue
        known[at, state] = cost, audit
        if at == len(steps) and state in exits and (best is None or (cost, audit) < best):
            best = cost, audit
        follower = _NEXT[state]
        stack.append((at, follower, cost + INSERT, audit + "I"))
        if at == len(steps):
            continue
        step = steps[at]
        stack.append((at + 1, state, cost + DELETE * step.times, audit + "D" * step.times))
        if step.goes:
            continue
        cost += CUT_OFF * (step.fault == "truncated")
        stack.append((at + 1, follower, cost + REROLE, audit + "R"))
        # Looked at first: an unchanged turn.
        if step.role[:1] == _INITIALS[follower]:
            stack.append((at + 1, follower, cost, audit + "K"))
        elif state == START and step.role[:1] == "s":
            stack.append((at + 1, SYSTEM, cost, audit + "K"))
    return best


def edited(steps: Iterable[Step], audit: str, entry: int = START) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that the edits leave."""
    left = iter(steps)
    edits, state = iter(audit), entry
    for edit in edits:
        if edit == "D":
            for _ in range(next(left).times - 1):
                next(edits)
            continue
        text = ""
        role = _ROLES[_NEXT[state]]
        if edit in "KR":
            step = next(left)
            text = step.text
            role = step.role if edit == "K" else role
        state = SYSTEM if state == START and role[:1] == "s" else _NEXT[state]
        yield role, text


@dataclass
class Block:
    """Consecutive steps of one conversation, with the counts over their turns."""

    conv_id: int | None
    steps: list[Step]
    least_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0
    illegal: int = 0

    def add(self, turn: int | None, steps: list[Step]) -> None:
        before = self.steps[-1].role[:1] if self.steps else None
        initial, times = steps[0].role[:1], sum(step.times for step in steps)
        self.illegal += times - 1 + (before is not None and before + initial not in _LEGAL_PAIRS)
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.least_turn = turn if self.least_turn is None else self.least_turn
            self.last_turn = turn
        self.steps.extend(steps)

    def row(self, number: int, whole: bool) -> dict:
        if whole:
            paths = [(START, ASSISTANT, *cheapest_edits(self.steps))]
        else:
            ways = ((a, b, cheapest_edits(self.steps, a, (b,))) for a in range(4) for b in range(4))
            paths = [(a, b, *found) for a, b, found in ways if found]
        faults = [(step.fault, step.times) for step in self.steps]
        return {
            "conv_id": self.conv_id,
            "block": number,
            "whole": whole,
            "least_turn": self.least_turn,
            "last_turn": self.last_turn,
            "turns": self.turns,
            **{name: sum(n for fault, n in faults if fault == name) for name in ("blank", "duplicate", "truncated")},
            "illegal": self.illegal,
            "first_initial": self.steps[0].role[:1],
            "last_initial": self.steps[-1].role[:1],
            "paths": [dict(zip(("entry", "exit", "cost", "audit"), path, strict=True)) for path in paths],
            "steps": [step._asdict() for step in self.steps],
        }


_COUNTS = ("least_turn", "last_turn", "turns", "blank", "duplicate", "truncated", "illegal")
_BLOCK_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("block", pa.int64()),
        ("whole", pa.bool_()),
        *((name, pa.int64()) for name in _COUNTS),
        ("first_initial", pa.string()),
        ("last_initial", pa.string()),
        ("paths", pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64(), "audit": pa.string()}))),
        ("steps", pa.list_(pa.struct({"role": pa.string(), "text": pa.string(), "times": pa.int64(), "fault": pa.string()}))),
    ]
)
_DECISION_ARROW = pa.schema(
    {"conv_id": pa.int64(), "block": pa.int64()}
    | {name: pa.int64() for name in _COUNTS}
    | {"entry": pa.int32(), "cost": pa.int64(), "audit": pa.string()}
)
_TURN_ARROW = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string()})
_DIGEST_ARROW = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})
_BLOCK_SCHEMA, _DECISION_SCHEMA, _TURN_SCHEMA = map(from_arrow_schema, (_BLOCK_ARROW, _DECISION_ARROW, _TURN_ARROW))
# A block has fewer than 256 turns after its repair.
_PLACE_BITS = 8


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the turns of one task, which come in order. The first and the last
    conversation may go on in the neighbouring tasks."""
    number = TaskContext.get().partitionId() << 32
    block, inside = None, False
    for batch in batches:
        rows = []
        for turn in batch.to_pylist():
            new = block is None or turn["conv_id"] != block.conv_id
            if block is not None and (new or len(block.steps) >= BLOCK_STEPS):
                rows.append(block.row(number, inside and new))
                number += 1
                inside = new
                block = None
            block = block or Block(turn["conv_id"], [])
            block.add(turn["turn"], steps_of(turn["role"], turn["text"], turn["times"], turn["first"]))
        yield pa.RecordBatch.from_pylist(rows, schema=_BLOCK_ARROW)
    if block is not None:
        yield pa.RecordBatch.from_pylist([block.row(number, False)], schema=_BLOCK_ARROW)


def _joined(blocks: pa.Table) -> pa.Table:
    """The cheapest way through the blocks of one conversation, one row per block."""
    rows = sorted(blocks.to_pylist(), key=lambda row: row["block"])
    # For each state before a block: cost and edits to the end, and the path taken.
    onward = {state: (0, "") for state in COMPLETE}
    taken = []
    for row in reversed(rows):
        ways: dict[int, tuple[tuple[int, str], dict]] = {}
        for path in row["paths"]:
            if path["exit"] in onward:
                cost, audit = onward[path["exit"]]
                way = path["cost"] + cost, path["audit"] + audit
                if path["entry"] not in ways or way < ways[path["entry"]][0]:
                    ways[path["entry"]] = way, path
        onward = {state: way for state, (way, _) in ways.items()}
        taken.append({state: path for state, (_, path) in ways.items()})
    state, before = START, None
    for row, paths in zip(rows, reversed(taken), strict=True):
        path = paths[state]
        row |= {"entry": state, "cost": path["cost"], "audit": path["audit"]}
        if before:
            row["illegal"] += before["last_initial"] + row["first_initial"] not in _LEGAL_PAIRS
            # Turns are in order: only a block's first can stand in the one before.
            row["turns"] -= row["least_turn"] is not None and row["least_turn"] == before["last_turn"]
        state, before = path["exit"], row
    return pa.Table.from_pylist(rows, schema=_DECISION_ARROW)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"conv_id": row["conv_id"], "place": (row["block"] << _PLACE_BITS) + i, "role": role, "text": text}
            for row in batch.to_pylist()
            for i, (role, text) in enumerate(edited([Step(**s) for s in row["steps"]], row["audit"], row["entry"]))
        ]
        yield pa.RecordBatch.from_pylist(rows, schema=_TURN_ARROW)


@dataclass
class Repair:
    """``conversations``: conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit. ``turns``: the repaired turns as conv_id, place, role, text, where
    ``place`` puts a conversation's turns in order and may skip numbers."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Rows are taken in the order of turn, null turns first, and rows of one turn by
    role and text. ``gaps`` counts the numbers missing between the first and last
    turn, ``illegal`` the neighbouring turns whose roles may not follow each other;
    blank, duplicate and truncated count each row by its first fault. A null role
    or text is taken as empty, and null conv_ids are one conversation. Other columns are
    ignored; an empty table gives empty results.
    """
    spark = turns.sparkSession
    run = workspace.new_run_folder(spark, "conversations")
    said_before = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    (
        turns.select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            F.col("turn").cast("bigint").alias("turn"),
            *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")),
        )
        .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("times"))
        .withColumn("first", F.row_number().over(said_before) == 1)
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_blocks, _BLOCK_SCHEMA)
        .write.parquet(f"{run}/blocks")
    )
    blocks = spark.read.parquet(f"{run}/blocks")
    whole = blocks.where("whole").selectExpr(
        "*", "paths[0].entry AS entry", "paths[0].cost AS cost", "paths[0].audit AS audit"
    )
    blocks.where("NOT whole").drop("steps").groupBy("conv_id").applyInArrow(
        _joined, _DECISION_SCHEMA
    ).write.parquet(f"{run}/joined")
    joined = spark.read.parquet(f"{run}/joined")

    in_order = F.array_sort(F.collect_list(F.struct("block", "audit")))
    conversations = (
        whole.select(joined.columns).unionByName(joined)
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("last_turn") - F.min("least_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
            *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
            F.array_join(F.transform(in_order, lambda x: x["audit"]), "").alias("audit"),
        )
    )
    parts = ["conv_id", "block", "steps", "entry", "audit"]
    rest = blocks.where("NOT whole").select("conv_id", "block", "steps").join(
        joined.select("block", "entry", "audit"), "block"
    )
    repaired = whole.select(parts).unionByName(rest.select(parts)).mapInArrow(_repaired, _TURN_SCHEMA)
    return Repair(conversations, repaired)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per conversation; its turns come in order, over any number of batches."""
    started, conv_id, digest = False, None, hashlib.sha256()
    for batch in batches:
        done = []
        for turn in batch.to_pylist():
            if started and turn["conv_id"] == conv_id:
                digest.update(b"\n")
            else:
                if started:
                    done.append({"conv_id": conv_id, "sha256": digest.hexdigest()})
                started, conv_id, digest = True, turn["conv_id"], hashlib.sha256()
            digest.update(f"{turn['role']}:{turn['text']}".encode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_pylist(done, schema=_DIGEST_ARROW)
    if started:
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "sha256": digest.hexdigest()}], schema=_DIGEST_ARROW)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """conv_id, sha256 of each conversation's ``role:text`` lines in the order of
    ``place``, to recognise equal conversations. A digest needs its lines one after
    the other, so one task reads a conversation, a batch at a time."""
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .select("conv_id", "role", "text")
        .mapInArrow(_hashed, "conv_id bigint, sha256 string")
    )
