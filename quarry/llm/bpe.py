"""Byte-pair encoding and decoding of whole texts with a published word-level vocabulary.

Reads a tokenizer file whose texts are normalised (NFC, single spaces, lower
case), split into words, and merged byte by byte, with a marker on the last part
of each word. Texts and ids never leave their task; a cache of encoded words
makes the frequent ones cheap and is emptied when full.

Null and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quarry.llm.words import slices

CACHED_WORDS = 200_000
SHORT_WORD = 64
TEXT_BYTES = 4_000_000


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and token_ids, the ids of the whole text as little-endian unsigned 32-bit integers."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids binary"
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, bpe=_shared(docs, tokenizer_file)), schema)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows of `encode` with a column decoded, the tokens of the ids joined by spaces."""
    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, token_ids binary, decoded string"
    encoded = encoded.select("doc_id", "token_ids")
    return encoded.mapInArrow(partial(_decode, bpe=_shared(encoded, tokenizer_file)), schema)


def _shared(df: DataFrame, tokenizer_file: str) -> Broadcast:
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(WordBpe(file.read()))


def _encode(batches: Iterator[pa.RecordBatch], bpe: Broadcast) -> Iterator[pa.RecordBatch]:
    encode_text = bpe.value.encode
    for batch in slices(batches, "text", TEXT_BYTES):
        ids = [encode_text(text) if text else b"" for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "token_ids"])


def _decode(batches: Iterator[pa.RecordBatch], bpe: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [bpe.value.decode(ids) for ids in part["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])


class WordBpe:
    """The vocabulary and merges of a tokenizer file, as its JSON text."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [token for token, _ in sorted((vocabulary | self.special).items(), key=lambda x: x[1])]
        chars = _byte_characters()
        self.inner = [vocabulary[c] for c in chars]
        self.last = [vocabulary[c + end] for c in chars]
        self.merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(spec["model"]["merges"])
        }
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.markers = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.cache: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        parts = []
        for i, piece in enumerate(self.markers.split(text)):
            if i % 2:
                parts.append(self.special[piece].to_bytes(4, "little"))
            else:
                parts += [self.cache.get(w) or self._word(w) for w in self.words.findall(self._normal(piece))]
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with a space between each two, special tokens included."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])

    def _normal(self, text: str) -> str:
        if not text.isascii():
            # A capital sigma becomes the ordinary small one, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def _word(self, word: str) -> bytes:
        data = word.encode()
        ids = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
        ids = self._merge_short(ids) if len(ids) <= SHORT_WORD else self._merge_long(ids)
        packed = np.array(ids, "<u4").tobytes()
        if len(data) <= SHORT_WORD:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            self.cache[word] = packed
        return packed

    def _merge_short(self, ids: list[int]) -> list[int]:
        """Merge the best-ranked pair, the leftmost of equals, until none is left.

        `ranks` holds the rank and result of each adjacent pair, next to `ids`.
        """
        merges, none = self.merges, (len(self.merges), -1)
        ranks = [merges.get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != none:
            i = ranks.index(best)
            ids[i : i + 2] = [best[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = merges.get((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = merges.get((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges with a heap of pairs, for words in which repeated scans would be slow."""
        left, right = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (found := self.merges.get((ids[i], ids[j]))):
                heapq.heappush(heap, (found[0], i, ids[i], ids[j], found[1]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while heap:
            _, i, first, second, merged = heapq.heappop(heap)
            j = right[i]
            if ids[i] != first or j < 0 or ids[j] != second:
                continue
            ids[i], ids[j], right[i] = merged, -1, right[j]
            if right[j] >= 0:
                left[right[j]] = i
            offer(left[i], i)
            offer(i, right[i])
        return [i for i in ids if i >= 0]


def _byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    at = {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(others)}
    return [chr(at[b]) for b in range(256)]
