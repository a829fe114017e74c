"""Secrets in texts: single patterns, and credentials whose parts lie near each other.

Assignments to names like `password`, access key ids and long hexadecimal runs
are reported on their own. A long token of mixed letters and digits, or the
address of a service, is a weak candidate: it is reported only if the other
parts of a credential are in its scope. A scope reaches `reach` characters to
either side and ends at an empty line. A mixed token needs an access key id in
its scope, and an address needs both an access key id and a mixed token. The
scopes of all texts of a batch are joined with the sorted places of the parts by
binary search, so the work grows with the number of parts and not of their pairs.

Spans are (kind, start, end) in characters, the end exclusive. Null and empty
texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices

KINDS = ("assign", "access", "hex", "token", "address")
BASE_KINDS = KINDS[:3]
TEXT_BYTES = 8_000_000

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}")
_ADDRESS = re.compile(r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[A-Za-z0-9._~/-]*)?")
_EMPTY_LINE = re.compile(r"\n[\x20\t\r]*\n")

_SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(docs: DataFrame, reach: int = 400) -> DataFrame:
    """doc_id and secrets, the spans of each text by start and then by kind as in KINDS."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets {_SPANS}"
    return docs.select("doc_id", "text").mapInArrow(partial(_scan, reach=reach), schema)


def redact_secrets(docs: DataFrame, mask: str = "<secret>", reach: int = 400) -> DataFrame:
    """The documents with each stretch of secrets replaced by `mask`; n_chars follows, where there is one."""
    clean = docs.mapInArrow(partial(_redact, mask=mask, reach=reach), docs.schema)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_chars").isNotNull(), F.length("text"))
        clean = clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return clean


def _scan(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    for batch in slices(batches, "text", TEXT_BYTES):
        found = [
            [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in spans]
            for spans in _secrets(batch["text"].to_pylist(), reach)
        ]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])


def _redact(batches: Iterator[pa.RecordBatch], mask: str, reach: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        texts = batch["text"].to_pylist()
        for i, spans in enumerate(_secrets(texts, reach)):
            if spans:
                parts, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        parts += [texts[i][at:start], mask]
                    at = max(at, end)
                texts[i] = "".join([*parts, texts[i][at:]])
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def _secrets(texts: list[str | None], reach: int) -> list[list[tuple[int, int, int]]]:
    """(start, number of the kind, end) of all secrets of each text, sorted."""
    found: list[list[tuple[int, int, int]]] = [_single(text) if text else [] for text in texts]
    for i, kind, start, end in _linked(texts, found, reach):
        found[i].append((start, kind, end))
    return [sorted(spans) for spans in found]


def _single(text: str) -> list[tuple[int, int, int]]:
    spans = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    return spans


def _linked(texts: list[str | None], found: list, reach: int) -> Iterator[tuple[int, int, int, int]]:
    """Weak candidates with their complementary parts in scope: text, kind, start and end."""
    access, tokens, addresses, ends = [], [], [], []
    offset = 0
    for i, text in enumerate(texts):
        if text and (own := [start for start, kind, _ in found[i] if kind == 1]):
            access += [offset + start for start in own]
            taken = {start for start, _, _ in found[i]}
            tokens += [(offset, i, *m.span()) for m in _TOKEN.finditer(text) if m.start() not in taken]
            addresses += [(offset, i, *m.span()) for m in _ADDRESS.finditer(text)]
            ends += [offset, *(offset + m.start() for m in _EMPTY_LINE.finditer(text)), offset + len(text)]
        offset += len(text or "") + 1

    near_access = _in_scope(tokens, np.array(access), np.array(ends), reach)
    tokens = [x for x, near in zip(tokens, near_access) if near]
    token_places = np.array([offset + start for offset, _, start, _ in tokens], np.int64)
    with_token = _in_scope(addresses, token_places, np.array(ends), reach)
    with_access = _in_scope(addresses, np.array(access), np.array(ends), reach)
    for _, i, start, end in tokens:
        yield i, 3, start, end
    for (_, i, start, end), near in zip(addresses, with_token & with_access):
        if near:
            yield i, 4, start, end


def _in_scope(parts: list[tuple[int, int, int, int]], places: np.ndarray, ends: np.ndarray, reach: int) -> np.ndarray:
    """Whether each part has one of the sorted `places` in its scope."""
    if not parts or not len(places):
        return np.zeros(len(parts), bool)
    start, end = np.array([(offset + a, offset + b) for offset, _, a, b in parts]).T
    scope = np.searchsorted(ends, start, side="right")
    low = np.maximum(start - reach, ends[scope - 1])
    high = np.minimum(end + reach, ends[np.minimum(scope, len(ends) - 1)])
    return np.searchsorted(places, high) > np.searchsorted(places, low)
