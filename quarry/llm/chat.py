"""Chat formatting: conversations as training text, with the assistant's words under a loss mask.

A turn becomes `<|turn|>role<|text|>text<|end|>` and a newline. The marks cannot occur inside a role
or text: there, each `<` that is followed by any number of backslashes and a `|`
gets one more backslash after it, and reading takes it away again.

Each portion of about `TEXT_BYTES` of turns is assembled by column: the lengths of all pieces give their
places in one buffer, into which marks, roles and texts are copied at once. A
conversation that goes on in the next portion continues there as another part, so
memory is bounded by the portion, or by one longer text, and not by the longest conversation.

Null roles and texts count as empty. Turns are ordered by turn, then role, then
text, nulls first. Rows with a null conv_id are one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.groups import starts_of
from quarry.llm.words import slices, utf8

TEXT_BYTES = 4_000_000

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>\n"

_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
_LOSS = pa.struct({"start": pa.int32(), "length": pa.int32()})
_ID = ["no_id", "known_id"]


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id, part, formatted and loss: the stretches of `formatted` (start and length in
    characters) that hold a text of `learned_role`. The parts of a conversation follow each
    other in one partition and together are its text."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    keyed = turns.select(
        F.col("conv_id").isNull().cast("int").alias("no_id"),
        F.coalesce("conv_id", F.lit(0)).alias("known_id"),
        "turn", "role", "text",
    )
    ordered = keyed.repartition(*_ID).sortWithinPartitions(*_ID, "turn", "role", "text")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, 0
        for batch in slices(batches, "text", TEXT_BYTES):
            if batch.num_rows:
                starts = starts_of(batch, _ID)
                first = tuple(batch[k][0].as_py() for k in _ID)
                parts = np.zeros(len(starts), np.int32)
                parts[0] = part = part + 1 if first == last else 0
                part = part if len(starts) == 1 else 0
                last = tuple(batch[k][-1].as_py() for k in _ID)
                yield _assemble(batch, starts, parts, learned_role)

    schema = f"conv_id {kind}, part int, formatted string, loss array<struct<start: int, length: int>>"
    return ordered.mapInArrow(assemble, schema)


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), r"<(\\*)\|", r"<\\\1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _assemble(batch: pa.RecordBatch, starts: np.ndarray, parts: np.ndarray, learned_role: str) -> pa.RecordBatch:
    pieces = [TURN, utf8(_escaped(batch["role"])), TEXT, utf8(_escaped(batch["text"])), END]
    lengths = [len(p) if isinstance(p, bytes) else np.diff(p[1]) for p in pieces]
    turn_ends = np.cumsum(sum(lengths))
    places, at = [], np.concatenate([[0], turn_ends[:-1]])
    out = np.empty(turn_ends[-1], np.uint8)
    for piece, length in zip(pieces, lengths):
        places.append(at)
        if isinstance(piece, bytes):
            out[at[:, None] + np.arange(length)] = np.frombuffer(piece, np.uint8)
        else:
            data, offsets = piece
            if len(at) == 1:
                out[at[0] : at[0] + len(data)] = data
            else:
                out[np.arange(len(data)) + np.repeat(at - offsets[:-1], length)] = data
        at = at + length

    characters = np.zeros(len(out) + 1, np.int32)
    np.cumsum((out & 0xC0) != 0x80, dtype=np.int32, out=characters[1:])
    bounds = np.append(places[0][starts], len(out))
    learned = np.flatnonzero(pc.equal(batch["role"], learned_role).fill_null(False).to_numpy(zero_copy_only=False))
    of = np.searchsorted(starts, learned, side="right") - 1
    begin, end = places[3][learned], places[4][learned]
    loss = pa.StructArray.from_arrays(
        [pa.array(characters[begin] - characters[bounds[of]], pa.int32()), pa.array(characters[end] - characters[begin], pa.int32())],
        fields=list(_LOSS),
    )
    texts = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])
    loss_bounds = pa.array(np.searchsorted(of, np.arange(len(starts) + 1)), pa.int32())
    ids = batch["known_id"].take(pa.array(starts))
    ids = pc.if_else(pc.equal(batch["no_id"].take(pa.array(starts)), 1), pa.scalar(None, ids.type), ids)
    columns = [ids, pa.array(parts), texts, pa.ListArray.from_arrays(loss_bounds, loss)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "formatted", "loss"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation holds, read back from the rows of `format_conversations` as they come:
    conv_id, n_turns, turns_sha256 (role, newline, text, newline of each turn), loss_chars and
    loss_sha256 (all text under the loss mask) and formatted_chars."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        _digests,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now = None
    for batch in batches:
        done = []
        for conv_id, part, text, loss in zip(*(column.to_pylist() for column in batch.columns)):
            if part == 0:
                done += [now] if now else []
                now = [conv_id, 0, sha256(), 0, sha256(), 0]
            for role, said in _TURN.findall(text):
                now[1] += 1
                now[2].update(f"{unescaped(role)}\n{unescaped(said)}\n".encode())
            for span in loss:
                learned = unescaped(text[span["start"] : span["start"] + span["length"]])
                now[3] += len(learned)
                now[4].update(learned.encode())
            now[5] += len(text)
        yield _rows(done, names, batch.schema.field("conv_id").type)
    if now:
        yield _rows([now], names, batch.schema.field("conv_id").type)


def _rows(found: list[list], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in found]
    types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
    return pa.RecordBatch.from_arrays(columns, names)
