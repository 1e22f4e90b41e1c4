"""Repair conversations whose turns no longer alternate.

A sound conversation is an optional system turn followed by user and assistant
turns in pairs. Blank and repeated turns have to go; for the rest the cheapest
edits are sought that make the conversation sound: keep a turn, change its role,
delete it, or insert an empty one.

What has been said so far is one of a few states, and an item stands for the
best way from a state before some row to a wanted end. Items are deduced from
each other, taken from an agenda in the order of their cost and edits (Knuth's
generalisation of the shortest path), and final once taken, so the search ends
with the item it was started for. Rows are read in blocks: the items of a block
join those of the blocks before it, so a conversation of any length passes
through bounded memory, apart from one letter a turn for its edits.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from routeflow.llm.frames import raw_texts, slices

BLOCK_ROWS = 2048
BLOCK_BYTES = 8 << 20

# Costs of the edits, by the letter that stands for each in an audit.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3  # a turn without an end costs this much more unless it is deleted

# States: nothing said yet, then who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (START, ASSISTANT)  # where a conversation may end
ANSWER = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}  # whose turn it is
KEEPS = {(START, b"s"): SYSTEM, **{(state, b"a" if after == ASSISTANT else b"u"): after for state, after in ANSWER.items()}}
NAMES = {USER: b"user", ASSISTANT: b"assistant"}

BLANK = b" \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")


def applied(state: int, edit: str, role: bytes) -> int | None:
    """The state after an edit of a turn with the initial ``role``; None where
    the edit is not possible."""
    return state if edit == "D" else KEEPS.get((state, role)) if edit == "K" else ANSWER[state]


@lru_cache(maxsize=100_000)
def lightest(turns: tuple[tuple[bytes, str], ...], ends: tuple[int, ...], last: bool,
             goal: int | None = None) -> dict[int, tuple[int, str]]:
    """Cost and edits of the best way from each state through ``turns`` to one of
    ``ends``; equal costs go to the edits first in the alphabet. Turns are pairs
    of initial and fault. With ``goal`` the search stops at that state's item.
    Only the ``last`` block may end with inserted turns.

    The edits of one item's derivations start with different letters, as each
    edit leads to one state only. So the first letter decides ties, and a
    derivation needs to know no more than the item it continues with.
    """
    size = len(turns)
    agenda = [(0, 0, "", end, None) for end in ends]
    final: dict[tuple[int, int], tuple[int, str, tuple | None]] = {}
    while agenda:
        cost, used, edit, state, after = heapq.heappop(agenda)
        item = (used, state)
        if item in final:
            continue
        final[item] = (cost, edit, after)
        if used == size and state == goal:
            break
        if used or last:
            for before in range(4):
                if ANSWER[before] == state:
                    heapq.heappush(agenda, (cost + COSTS["I"], used, "I", before, item))
        if used < size:
            role, fault = turns[size - used - 1]
            for edit in "D" if fault in ("blank", "duplicate") else "DKR":
                more = COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                for before in range(4):
                    if applied(before, edit, role) == state:
                        heapq.heappush(agenda, (cost + more, used + 1, edit, before, item))
    out = {}
    for state in range(4) if goal is None else [goal]:
        item = (size, state)
        if item in final:
            letters = []
            cost = final[item][0]
            while item is not None:
                _, edit, item = final[item]
                letters.append(edit)
            out[state] = (cost, "".join(letters))
    return out


def rewritten(state: int, edits: str, turns: list[tuple[bytes, bytes]]) -> Iterator[tuple[str, bytes, bytes]]:
    """Edit, role and text of each turn that ``edits`` leave of ``turns``."""
    rest = iter(turns)
    for edit in edits:
        role, text = (b"", b"") if edit == "I" else next(rest)
        state = applied(state, edit, role[:1])
        if edit != "D":
            yield edit, role if edit == "K" else NAMES[state], text


class Conversation:
    """What is known of a conversation whose turns arrive in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.counts = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.turns: list[tuple[bytes, bytes]] = []  # of the open block
        self.faults: list[str] = []
        self.held = 0
        self.previous = self.first_turn = self.last_turn = None
        self.distinct = 0
        # the best ways so far: state, cost, edits as linked pieces, digest; in the order of their edits
        self.ways = [(START, 0, None, hashlib.sha256())]

    def add(self, turn: int | None, role: bytes, text: bytes, repeated: bool) -> None:
        said = text.rstrip(BLANK)
        fault = ("blank" if not said else "duplicate" if repeated or self.previous == (turn, role, text)
                 else "" if said[-1:] in (b".", b"!", b"?") else "truncated")
        if fault:
            self.counts[fault] += 1
        if self.previous and self.previous[1][:1] + role[:1] not in (b"su", b"ua", b"au"):
            self.counts["illegal"] += 1
        self.previous = (turn, role, text)
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct = turn, self.distinct + 1
        self.turns.append((role, text))
        self.faults.append(fault)
        self.held += len(text)
        if len(self.turns) >= BLOCK_ROWS or self.held >= BLOCK_BYTES:
            self.close_block(False)

    def close_block(self, last: bool) -> None:
        """Join the open block's items to the ways that lead to it."""
        block = tuple((role[:1], fault) for (role, _), fault in zip(self.turns, self.faults, strict=True))
        goal = START if last and len(self.ways) == 1 and self.ways[0][0] == START else None
        chosen = []
        for ends in [SOUND] if last else [(end,) for end in range(4)]:
            items = lightest(block, ends, last, goal)
            ways = [(cost + items[state][0], rank, items[state][1], ends[0])
                    for rank, (state, cost, _, _) in enumerate(self.ways) if state in items]
            if ways:
                chosen.append(min(ways))
        following = []
        for cost, rank, edits, end in sorted(chosen, key=lambda way: way[1:]):
            state, _, before, digest = self.ways[rank]
            digest, empty = digest.copy(), state == START
            for _, role, text in rewritten(state, edits, self.turns):
                digest.update((b"" if empty else b"\n") + role + b":" + text)
                empty = False
            following.append((end, cost, (before, edits), digest))
        self.ways, self.turns, self.faults, self.held = following, [], [], 0

    def report(self) -> dict:
        self.close_block(True)
        (_, cost, edits, digest), pieces = self.ways[0], []
        while edits:
            edits, piece = edits
            pieces.append(piece)
        gaps = self.last_turn - self.first_turn + 1 - self.distinct if self.distinct else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": cost, "audit": "".join(reversed(pieces)),
                "repaired_sha256": digest.hexdigest()}


def ordered_turns(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with ``repeated``: whether an earlier turn has the same role and text."""

    def said(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(" "))

    rows = conversations.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                                said(role).alias("role"), said(text).alias("text"))
    marked = rows.select("*", F.xxhash64("role", "text").alias("mark"), F.xxhash64("text", "role").alias("mark2"))
    again = (marked.groupBy("conv_id", "mark", "mark2").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
             .where(F.col("n") > 1).withColumnsRenamed({"conv_id": "id", "mark": "m", "mark2": "m2"}))
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("m")) & (F.col("mark2") == F.col("m2"))
    return marked.join(again, same, "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("repeated"))


REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def with_id(conversations: DataFrame, conv_id: str, fields: str) -> StructType:
    return StructType([StructField("conv_id", conversations.schema[conv_id].dataType), *StructType.fromDDL(fields).fields])


def repair_report(conversations: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row a conversation: its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns whose first fault this is, ``illegal`` neighbours
    that may not follow each other. ``cost`` and ``audit`` tell the repair, one
    letter an edit (K keep, R change the role, D delete, I insert), and
    ``repaired_sha256`` is the digest of the repaired lines ``role:text``.

    Turns are taken by number, null first, then by role and text. A null role
    or text counts as one space, a null id as an id of its own. Repeated rows are
    duplicates. Texts are read whole. Other columns play no part, and an empty
    table gives an empty report.

    A conversation is read in order by one task, because its digest cannot be
    joined from parts; repeated turns are found before, over all tasks.
    """
    schema = with_id(conversations, conv_id, REPORT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one: Conversation | None = None
        for part in chain.from_iterable(map(slices, batches)):
            done = []
            for own, number, who, said, repeated in zip(
                    part.column("conv_id").to_pylist(), part.column("turn").to_pylist(), raw_texts(part, "role"),
                    raw_texts(part, "text"), part.column("repeated").to_pylist(), strict=True):
                if open_one is None or own != open_one.conv_id:
                    if open_one is not None:
                        done.append(open_one.report())
                    open_one = Conversation(own)
                open_one.add(number, who, said, repeated)
            yield from reported(done)
        if open_one is not None:
            yield from reported([open_one.report()])

    def reported(done: list[dict]) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=arrow)

    arrow = to_arrow_schema(schema)
    turns = ordered_turns(conversations, conv_id, turn, role, text)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, schema).withColumnRenamed("conv_id", conv_id))


def repair_conversations(conversations: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The repaired conversations, one row a turn: ``conv_id``, ``turn`` (from 0),
    ``role``, ``text`` and the ``edit`` that gave it. The rules are those of
    :func:`repair_report`; a conversation of which nothing is left has no row."""
    names = {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
    audits = repair_report(conversations, **names).select(
        F.col(conv_id).alias("conv_id"), F.lit(None).cast("bigint").alias("turn"), F.lit(None).cast("string").alias("role"),
        F.col("audit").alias("text"), F.lit(0).alias("part"))
    turns = ordered_turns(conversations, **names).drop("repeated").withColumn("part", F.lit(1))
    schema = with_id(conversations, conv_id, "turn bigint, role string, text string, edit string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, place, number, state = "", 0, 0, START
        for part in chain.from_iterable(map(slices, batches)):
            rows = []
            for own, who, said, kind in zip(part.column("conv_id").to_pylist(), raw_texts(part, "role"),
                                            raw_texts(part, "text"), part.column("part").to_pylist(), strict=True):
                end = place
                if kind == 0:  # the audit comes before its conversation's turns
                    edits, place, number, state = said.decode(), 0, 0, START
                    end = 0
                    while edits[end:end + 1] == "I":
                        end += 1
                    turn_row = []
                else:
                    end += 1
                    while edits[end:end + 1] == "I":  # inserted after this turn
                        end += 1
                    turn_row = [(who, said)]
                for edit, new_role, new_text in rewritten(state, edits[place:end], turn_row):
                    rows.append((own, number, new_role.decode(), new_text.decode(), edit))
                    number += 1
                for edit in edits[place:end]:
                    state = applied(state, edit, who[:1] if who else b"")
                place = end
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow.types, strict=True)],
                                                 names=arrow.names)

    arrow = to_arrow_schema(schema)
    return (turns.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .mapInArrow(run, schema).withColumnsRenamed({"conv_id": conv_id, "turn": turn, "role": role, "text": text}))
