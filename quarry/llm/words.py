"""Words and word shingles of Arrow text columns as 64-bit codes, a batch at a time.

Everything works on the UTF-8 bytes: the word patterns used here tell ASCII
characters apart and treat all others alike, so no text has to be decoded.
Two different words share a code with a chance of about 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words made of letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
#: Bytes of words that end only at a space or at tab, newline and the like.
NON_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

_PREFIX = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_LONG_WORD = 64


@dataclass
class Words:
    codes: np.ndarray
    #: Row i has the words row_starts[i] to row_starts[i + 1].
    row_starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each has at most `max_bytes`; a longer text comes alone."""
    for batch in batches:
        _, offsets = utf8(batch[column])
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, is_word: np.ndarray) -> Words:
    """The words of each text, with A-Z in lower case; `is_word` tells the bytes of words."""
    data, offsets = utf8(column)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(_codes(padded, begins, ends - begins), np.searchsorted(begins, offsets))


def _codes(padded: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    codes = mix(lengths.astype(np.uint64) ^ (eight[begins] & _PREFIX[np.minimum(lengths, 8)]) * np.uint64(0x9E3779B97F4A7C15))
    for at in range(8, _LONG_WORD, 8):
        rest = np.flatnonzero(lengths > at)
        if not len(rest):
            break
        part = eight[begins[rest] + at] & _PREFIX[np.minimum(lengths[rest] - at, 8)]
        codes[rest] = mix(codes[rest] * np.uint64(3) ^ part)
    for i in np.flatnonzero(lengths > _LONG_WORD):
        whole = padded[begins[i] : begins[i] + lengths[i]].tobytes()
        codes[i] = int.from_bytes(blake2b(whole, digest_size=8).digest(), "little")
    codes[codes == 0] = 1
    return codes


def shingles(words: Words, width: int) -> Words:
    """The runs of `width` words of each row, repeats included; a shorter row is one run."""
    counts = np.diff(words.row_starts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    row_starts = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(row_starts[-1]) + np.repeat(words.row_starts[:-1] - row_starts[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    codes = length.astype(np.uint64)
    for i in range(width):
        within = length > i
        if within.all():
            codes = mix(codes * np.uint64(3) ^ words.codes[first + i])
        else:
            codes[within] = mix(codes[within] * np.uint64(3) ^ words.codes[first[within] + i])
    return Words(codes, row_starts)
