"""Repair of the structure of conversations by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Each turn is kept (free), given the role user or assistant (1) or
deleted (2), and an empty user or assistant turn may be inserted anywhere (5). A
turn has at most one fault, the first that applies: blank, duplicate (of an
earlier turn with the same role and text) or truncated (no `.`, `!` or `?` at its
end). Blank and duplicate turns must be deleted. A truncated one that stays costs
5 more. Of equally cheap repairs, the one whose edits spell the least word wins.

1. Only the shape of each turn (initial of its role, fault) is sorted, from the
   last turn to the first. The least cost from each state of the pattern to the end
   is carried backward, and written down only at checkpoints. The blocks between
   them grow as a conversation goes on, so that one of n turns has about the square
   root of 2n blocks and none much longer than that.
2. The checkpoints join the stream of whole turns, each ahead of its block. There,
   the costs within the block are computed again and its edits are read off, walking
   forward. The stream holds the shapes of one block, and never a whole conversation.

Turns are ordered by turn, nulls first, then by role and text. Null roles and texts
count as empty. Rows with a null conv_id are one conversation. Rows that repeat are
duplicates. A role counts by its first letter, so `user` and `u` are alike.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
FIRST_BLOCK = 64

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
FAULTS = (None, "truncated", "blank", "duplicate")

#: What came last: nothing, a system, a user or an assistant turn. A conversation may end after the first and last.
_ENDS = (0, 2 * INSERT, INSERT, 0)
#: The state after the next user or assistant turn, whichever is due.
_DUE = (2, 2, 3, 2)
#: For each initial of a role the state after a turn that is kept, or None where it is not due.
_KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_INITIALS = "sua?"
_KEEPS = [_KEPT.get(initial, (None,) * 4) for initial in _INITIALS]

_EDITS = "turn long, fault string, edit string, old_role string, role string, text string"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit in order: conv_id, turn, fault, edit (K keep, R new role, D delete, I insert),
    old_role, role and text. The rows other than D are the repaired conversation. Those of one
    conversation follow each other in one partition."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # Texts are ordered by their beginning and a digest, which also stand for them where the text itself is not needed.
    whole = whole.withColumns({"head": F.left("text", F.lit(32)), "digest": F.unhex(F.md5("text"))})
    order = [F.asc_nulls_first("turn"), "place", F.desc("nth"), "role", "head", "digest"]
    blocks = _shapes(whole).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("head"), F.desc("digest")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    blocks = blocks.drop("role", "head", "digest").mapInArrow(
        _checkpoints, f"conv_id {kind}, turn long, nth long, shapes binary, costs array<long>"
    )
    stream = whole.withColumn("place", F.lit(1)).unionByName(blocks.withColumn("place", F.lit(0)), allowMissingColumns=True)
    stream = stream.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return stream.select("conv_id", "turn", "role", "text", "nth", "shapes", "costs").mapInArrow(
        _repair, f"conv_id {kind}, {_EDITS}"
    )


def _shapes(whole: DataFrame) -> DataFrame:
    """Equal turns with their number, the initial of the role, the fault that the first has and whether it is the first."""
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", FAULTS.index("blank")).when(last.isin(".", "!", "?"), 0).otherwise(FAULTS.index("truncated"))
    initial = F.coalesce(F.nullif(F.instr(F.lit(_INITIALS[:3]), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    same = ["conv_id", "role", "head", "digest"]
    equal = whole.select(*same, "turn", initial.alias("initial"), fault.alias("fault"))
    equal = equal.groupBy(*same, "turn", "initial", "fault").agg(F.count("*").alias("n"))
    earlier = F.row_number().over(Window.partitionBy(*same).orderBy(F.asc_nulls_first("turn")))
    return equal.withColumn("first", earlier == 1)


def _before(shape: int, after: tuple) -> tuple:
    """The least cost to the end from each state before a turn, given those after it."""
    initial, fault = divmod(shape, 4)
    costs = [DELETE + cost for cost in after]
    if fault < 2:
        more, kept = fault * TRUNCATED, _KEEPS[initial]
        for state in range(4):
            costs[state] = min(costs[state], more + RELABEL + after[_DUE[state]])
            if kept[state] is not None:
                costs[state] = min(costs[state], more + after[kept[state]])
    for _ in range(2):
        costs = [min(cost, INSERT + costs[due]) for cost, due in zip(costs, _DUE)]
    return tuple(costs)


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each conversation, the last first, with the costs after their end."""
    names, now, nth, shapes = ["conv_id", "turn", "nth", "shapes", "costs"], (), 0, bytearray()
    for batch in batches:
        done: list[tuple] = []
        rows = zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "initial", "fault", "n", "first")))
        for conv_id, turn, initial, fault, n, first in rows:
            if now != (conv_id,):
                if shapes:
                    done.append((*now, lowest, nth, bytes(reversed(shapes)), after))
                now, nth, shapes, after, costs = (conv_id,), 0, bytearray(), _ENDS, _ENDS
            for i in reversed(range(n)):
                if len(shapes) >= FIRST_BLOCK + nth:
                    done.append((conv_id, lowest, nth, bytes(reversed(shapes)), after))
                    nth, shapes, after = nth + 1, bytearray(), costs
                shape = 4 * initial + (fault if fault == 2 or (first and i == 0) else 3)
                costs, lowest = _before(shape, costs), turn
                shapes.append(shape)
        yield _rows(done, names, batch.schema.field("conv_id").type)
    if shapes:
        yield _rows([(*now, lowest, nth, bytes(reversed(shapes)), after)], names, batch.schema.field("conv_id").type)


def _walk(shapes: bytes, after: tuple, state: int, last: bool) -> tuple[list[tuple], int]:
    """The least of the cheapest edits through a block, each with the turn's fault and new role, and the state after it."""
    costs = [after]
    for shape in reversed(shapes):
        costs.append(_before(shape, costs[-1]))
    edits = []

    def insert() -> int:
        edits.append(("I", None, "assistant" if state == 2 else "user"))
        return _DUE[state]

    for shape in shapes:
        here, after = costs.pop(), costs[-1]
        initial, fault = divmod(shape, 4)
        while DELETE + after[state] != here[state] and INSERT + here[_DUE[state]] == here[state]:
            state = insert()
        kept = _KEEPS[initial][state]
        if DELETE + after[state] == here[state]:
            edits.append(("D", FAULTS[fault], None))
        elif kept is not None and fault * TRUNCATED + after[kept] == here[state]:
            edits.append(("K", FAULTS[fault], None))
            state = kept
        else:
            edits.append(("R", FAULTS[fault], "assistant" if state == 2 else "user"))
            state = _DUE[state]
    while last and _ENDS[state]:
        state = insert()
    return edits, state


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "turn", "fault", "edit", "old_role", "role", "text"]
    now, state, edits, conv_type = (), 0, deque(), None
    for batch in batches:
        done: list[tuple] = []
        conv_type = batch.schema.field("conv_id").type
        for conv_id, turn, role, text, nth, shapes, costs in zip(*(column.to_pylist() for column in batch.columns)):
            if now != (conv_id,):
                done += _inserted(now, edits)
                now, state = (conv_id,), 0
            if shapes is not None:
                found, state = _walk(shapes, tuple(costs), state, nth == 0)
                edits.extend(found)
                continue
            done += _inserted(now, edits)
            edit, fault, new_role = edits.popleft()
            done.append((conv_id, turn, fault, edit, role, new_role or role, text))
        yield _rows(done, names, conv_type)
    if edits:
        yield _rows(_inserted(now, edits), names, conv_type)


def _inserted(now: tuple, edits: deque) -> list[tuple]:
    """The turns to insert before the next turn of the conversation, or at its end."""
    rows = []
    while edits and edits[0][0] == "I":
        rows.append((*now, None, None, "I", None, edits.popleft()[2], ""))
    return rows


_TYPES = {
    "turn": pa.int64(), "nth": pa.int64(), "shapes": pa.binary(), "costs": pa.list_(pa.int64()),
    **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()),
}


def _rows(rows: list[tuple], names: list[str], conv_type: pa.DataType) -> pa.RecordBatch:
    types = [conv_type, *(_TYPES.get(name, pa.string()) for name in names[1:])]
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
    return pa.RecordBatch.from_arrays(columns, names)


def repair_reports(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, from the rows of
    `repair_conversations` as they come: conv_id, gaps (numbers missing between its turns),
    blank, duplicate and truncated turns, illegal (neighbours whose roles may not follow each
    other), cost, audit (the edits as a word) and repaired_sha256 (digest of `role:text` of the
    repaired turns, joined by newlines)."""
    kind = edits.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return edits.mapInArrow(_reports, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")


class _Report:
    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.counts = conv_id, dict.fromkeys(FAULTS, 0)
        self.first = self.turn = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest, self.joint = bytearray(), sha256(), ""

    def add(self, turn: int | None, fault: str | None, edit: str, old_role: str | None, role: str, text: str) -> None:
        self.audit += edit.encode()
        self.cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.cost += TRUNCATED * (fault == "truncated")
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"
        if edit != "I":
            self.counts[fault] += 1
            if self.role is not None:
                self.illegal += self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        faults = [self.counts[fault] for fault in ("blank", "duplicate", "truncated")]
        return self.conv_id, gaps, *faults, self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    report = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if report is None or report.conv_id != conv_id:
                done += [report.row()] if report else []
                report = _Report(conv_id)
            report.add(*edit)
        yield _rows(done, names, batch.schema.field("conv_id").type)
    if report:
        yield _rows([report.row()], names, batch.schema.field("conv_id").type)
