"""Benchmark decontamination: verbatim benchmark passages in documents, by suffix arrays.

Every task turns a few megabytes of its documents into one sequence of word
codes and sorts all suffixes of it. Every suffix of a benchmark item is then found
by binary search on its first `window` words, with all its places. An item with fewer
words is one suffix. A suffix goes on in a document for a word more than the next suffix
does from the next word there. So the longest match of each suffix at each place
follows from the last suffix to the first. What is not part of a longer match is reported.
Documents are neither shuffled nor joined.

Words are runs of letters, digits and non-ASCII characters, compared without
regard to the case of A-Z. Null and empty texts have no words. Benchmark rows
with one item_id are one item; a null item_id is an item named "null".

The benchmark goes to the tasks in blocks of at most `BLOCK_BYTES` of text, one at a
time. A larger one takes several passes, each of which adds to the findings of the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import RunTables
from quarry.llm.words import ALPHANUMERIC, slices, split_words

TEXT_BYTES = 8_000_000
BLOCK_BYTES = 16_000_000

_MATCHES = "array<struct<item: string, item_start: int, start: int, end: int>>"


@dataclass
class TestWindows:
    """Distinct windows of benchmark items, shorter ones filled up with 0."""

    codes: np.ndarray
    lengths: np.ndarray
    #: The number of the window that each suffix of an item text begins with; text i has numbers[starts[i]:starts[i + 1]].
    numbers: np.ndarray
    starts: np.ndarray
    #: The item that each text belongs to.
    names: list[str]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside matches), items (ids of the items
    with a match, sorted) and matches: the longest verbatim ones, as the item, the position of
    their first word in it, and those of the first word and of the word after the last in the document.

    Rows that repeat a doc_id are searched each. Other columns of the documents are ignored.
    """
    no_matches = F.array().cast(_MATCHES).alias("matches")
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), no_matches)
    tables = RunTables(docs.sparkSession, "benchmark-matches")
    n_blocks = _count_blocks(benchmark)
    for i in range(n_blocks):
        last, block = i == n_blocks - 1, _block(benchmark, window, i, n_blocks)
        schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {'' if last else 'text string, '}n_words long, n_hit long, matches {_MATCHES}"
        found = found.mapInArrow(partial(_search, windows=block, keep_text=not last), schema)
        if not last:
            found = tables.write(found, f"block-{i}")
            tables.drop(f"block-{i - 1}")
            block.destroy()
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda match: match["item"])))
    return found.select("doc_id", "n_words", "n_hit", items.alias("items"), "matches")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no window of a benchmark item occurs; rows and columns as they are."""
    tables = RunTables(docs.sparkSession, "clean-documents")
    n_blocks = _count_blocks(benchmark)
    for i in range(n_blocks):
        block = _block(benchmark, window, i, n_blocks)
        docs = docs.mapInArrow(partial(_clean, windows=block), docs.schema)
        if i < n_blocks - 1:
            docs = tables.write(docs, f"block-{i}")
            tables.drop(f"block-{i - 1}")
            block.destroy()
    return docs


def _count_blocks(benchmark: DataFrame) -> int:
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + 2 * total // BLOCK_BYTES if total > BLOCK_BYTES else 1


def _block(benchmark: DataFrame, window: int, i: int, n_blocks: int) -> Broadcast:
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text")
    part = F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    rows = items.where((part == i) & F.col("text").isNotNull()).distinct().collect()
    return benchmark.sparkSession.sparkContext.broadcast(_windows(sorted(rows), window))


def _windows(items: list, window: int) -> TestWindows:
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    rows, sizes = [np.zeros((0, window), np.uint64)], []
    for begin, end in zip(words.row_starts[:-1], words.row_starts[1:]):
        codes = np.zeros(max(end - begin, window if end > begin else 0), np.uint64)
        codes[: end - begin] = words.codes[begin:end]
        if end > begin:
            rows.append(np.lib.stride_tricks.sliding_window_view(codes, window))
        sizes.append(len(rows[-1]) if end > begin else 0)
    codes, numbers = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return TestWindows(codes, (codes != 0).sum(axis=1), numbers.ravel(), starts, [name for name, _ in items])


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """The positions of `codes` in the order of the next `depth` codes from each."""
    _, rank = np.unique(codes, return_inverse=True)
    order, sorted_by = np.argsort(rank), 1
    while sorted_by < depth:
        bits = int(rank.max()).bit_length() or 1
        parts = max(2, min(63 // bits, -(-depth // sorted_by)))
        key = rank.copy()
        for i in range(1, parts):
            key <<= bits
            key[: -i * sorted_by] |= rank[i * sorted_by :]
        order = np.argsort(key)
        new = np.zeros(len(key), np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank[order] = np.cumsum(new)
        sorted_by *= parts
    return order


def _bound(codes: np.ndarray, order: np.ndarray, windows: TestWindows, after: bool) -> np.ndarray:
    """For each window how many suffixes come before it, or with `after` also those that begin with it."""
    low, high = np.zeros(len(windows.codes), np.int64), np.full(len(windows.codes), len(order))
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        before, open_ = np.full(len(active), after), np.arange(len(active))
        for i in range(windows.codes.shape[1]):
            open_ = open_[windows.lengths[active[open_]] > i]
            ours, theirs = codes[order[middle[open_]] + i], windows.codes[active[open_], i]
            before[open_[ours != theirs]] = (ours < theirs)[ours != theirs]
            open_ = open_[ours == theirs]
        low[active[before]] = middle[before] + 1
        high[active[~before]] = middle[~before]
    return low


@dataclass
class Shard:
    """The suffix array of some texts, and where it has the windows of the benchmark."""

    counts: np.ndarray
    row_starts: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def rows_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.row_starts, places, side="right") - 1


def _shard(texts: pa.Array, windows: TestWindows) -> Shard:
    words = split_words(texts, ALPHANUMERIC)
    counts, width = np.diff(words.row_starts), windows.codes.shape[1]
    row_starts = words.row_starts[:-1] + np.arange(len(counts))  # a 0 ends each text, so no window spans two
    codes = np.zeros(len(words.codes) + len(counts) + width, np.uint64)
    codes[np.arange(len(words.codes)) + np.repeat(np.arange(len(counts)), counts)] = words.codes
    order = suffix_array(codes[:-width], width) if len(codes) > width else np.zeros(0, np.int64)
    begin, end = (_bound(codes, order, windows, after) for after in (False, True))
    return Shard(counts, row_starts, order, begin, end)


def _longest(shard: Shard, windows: TestWindows) -> np.ndarray:
    """Matches that no longer one contains, as rows of text, position in it, place and length."""
    found = [np.zeros((4, 0), np.int64)]
    hit = np.flatnonzero((shard.begin < shard.end)[windows.numbers])
    text = np.searchsorted(windows.starts, hit, side="right") - 1
    places: dict[int, np.ndarray] = {}
    later, lengths, before = np.zeros(0, np.int64), np.zeros(0, np.int64), (-1, -1)

    def report(which: np.ndarray) -> None:
        size = int(which.sum())
        found.append(np.stack([np.full(size, before[0]), np.full(size, before[1]), later[which], lengths[which]]))

    for i, at in zip(text[::-1].tolist(), hit[::-1].tolist()):
        number, position = int(windows.numbers[at]), at - int(windows.starts[i])
        if number not in places:
            places[number] = np.sort(shard.order[shard.begin[number] : shard.end[number]])
        now = places[number]
        now_lengths = np.full(len(now), windows.lengths[number])
        whole = np.ones(len(later), bool)
        if before == (i, position + 1):
            next_one = np.minimum(np.searchsorted(later, now + 1), len(later) - 1)
            goes_on = later[next_one] == now + 1
            now_lengths[goes_on] = lengths[next_one[goes_on]] + 1
            whole[next_one[goes_on]] = False
        report(whole)
        later, lengths, before = now, now_lengths, (i, position)
    report(np.ones(len(later), bool))
    return np.concatenate(found, axis=1)


def _search(batches: Iterator[pa.RecordBatch], windows: Broadcast, keep_text: bool) -> Iterator[pa.RecordBatch]:
    tests = windows.value
    match_type = pa.struct({"item": pa.string(), "item_start": pa.int32(), "start": pa.int32(), "end": pa.int32()})
    for batch in slices(batches, "text", TEXT_BYTES):
        shard = _shard(batch["text"], tests)
        item, position, place, length = _longest(shard, tests)
        row = shard.rows_of(place)
        start = place - shard.row_starts[row] if len(row) else place
        matches, n_hit = batch["matches"].to_pylist(), batch["n_hit"].to_numpy().copy()
        order = np.lexsort([position, start, row])
        hit, bounds = np.unique(row[order], return_index=True)
        for i, part in zip(hit.tolist(), np.split(order, bounds[1:])):
            own = zip(item[part].tolist(), position[part].tolist(), start[part].tolist(), (start + length)[part].tolist())
            matches[i] += [{"item": tests.names[k], "item_start": p, "start": a, "end": b} for k, p, a, b in own]
            n_hit[i] = _covered(np.array([(match["start"], match["end"]) for match in matches[i]]))
        columns = {"doc_id": batch["doc_id"]} | ({"text": batch["text"]} if keep_text else {})
        columns |= {"n_words": pa.array(shard.counts, pa.int64()), "n_hit": pa.array(n_hit), "matches": pa.array(matches, pa.list_(match_type))}
        yield pa.RecordBatch.from_pydict(columns)


def _covered(spans: np.ndarray) -> int:
    """How many places lie in any of the spans."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reached = np.maximum.accumulate(spans[:, 1])
    starts = np.maximum(spans[1:, 0], reached[:-1])
    return int(spans[0, 1] - spans[0, 0] + np.maximum(spans[1:, 1] - starts, 0).sum())


def _clean(batches: Iterator[pa.RecordBatch], windows: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        shard = _shard(batch["text"], windows.value)
        clean = np.ones(batch.num_rows, bool)
        for begin, end in zip(shard.begin[shard.begin < shard.end], shard.end[shard.begin < shard.end]):
            clean[shard.rows_of(shard.order[begin:end])] = False
        yield batch.filter(pa.array(clean))
