"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text of more than `chunk` characters never goes to the tokenizer at once. Its
chunks overlap, and two neighbours are spliced where both begin a word. The
tokenizer finds words from left to right and looks ahead, but never back. So the
words of a chunk that begins at a true boundary are true up to a few characters
before its end, and wherever the next chunk begins a word at one of those places,
all that follows there is true as well. If the two have no such place in common,
as within one very long word, the overlap is widened. Once it reaches back to the
last true boundary, a longer chunk starts there instead.

This holds for byte-level tokenizers without a normalizer. Strings of special
tokens within a text count as those tokens. Null and empty texts have no tokens,
and rows that repeat an id are counted each.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quarry.llm.words import slices

CHUNK = 65_536
OVERLAP = 512
TEXT_BYTES = 1_000_000
#: A contraction such as 're is told from a quotation mark by the two characters after it.
LOOK_AHEAD = 3


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8) and n_tokens of every document."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return docs.select("doc_id", "text").mapInArrow(partial(_count, spec=spec, chunk=chunk, overlap=overlap), schema)


def _count(batches: Iterator[pa.RecordBatch], spec: Broadcast, chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    counter = counter_of(spec.value)
    for batch in slices(batches, "text", TEXT_BYTES):
        texts = [text or "" for text in batch["text"].to_pylist()]
        counts = np.zeros(len(texts), np.int64)
        short = [i for i, text in enumerate(texts) if len(text) <= chunk]
        counts[short] = counter.count_short([texts[i] for i in short])
        for i in set(range(len(texts))).difference(short):
            counts[i] = counter.count_long(texts[i], chunk, overlap)
        n_bytes = pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], n_bytes, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])


@lru_cache(maxsize=1)
def counter_of(tokenizer_json: str) -> TokenCounter:
    """The counter of a tokenizer, kept for the next task of the same worker."""
    return TokenCounter(tokenizer_json)


class TokenCounter:
    """Counts tokens with a tokenizer given as the JSON text of its file."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark runs a task on each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("chunks can be spliced only for byte-level tokenizers without normalizer and prefix space")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.look_ahead = max([LOOK_AHEAD, *(len(token["content"]) for token in spec["added_tokens"])])

    def count_short(self, texts: list[str]) -> list[int]:
        return [len(found) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count_long(self, text: str, chunk: int, overlap: int) -> int:
        total, known, end = 0, 0, min(chunk, len(text))
        places, firsts, size = self._words(text, known, end)
        while end < len(text):
            shared, back, length = None, overlap, chunk
            while shared is None:
                start = end - back
                if start <= known:
                    # The last chunk gave no place to go on from, so a longer one takes over from its beginning.
                    start, length = known, 2 * (end - known) + chunk
                following = min(len(text), max(start + length, end + 1))
                next_places, next_firsts, next_size = self._words(text, start, following)
                if start == known:
                    shared = known
                else:
                    common = np.intersect1d(places[places <= end - self.look_ahead], next_places, assume_unique=True)
                    shared = int(common[-1]) if len(common) and common[-1] > known else None
                back *= 2
            total += self._before(shared, places, firsts, size) - self._before(known, places, firsts, size)
            known, end, places, firsts, size = shared, following, next_places, next_firsts, next_size
        return total + size - self._before(known, places, firsts, size)

    def _words(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Where the words of a chunk begin in the text, the number of tokens before each, and that of all."""
        found: Any = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array(found.word_ids)
        firsts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        offsets = found.offsets
        return np.array([start + offsets[i][0] for i in firsts.tolist()]), firsts, len(words)

    @staticmethod
    def _before(place: int, places: np.ndarray, firsts: np.ndarray, size: int) -> int:
        at = int(np.searchsorted(places, place))
        return int(firsts[at]) if at < len(firsts) else size
