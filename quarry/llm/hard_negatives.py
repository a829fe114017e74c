"""Hard negatives: for anchors and their positives, the most similar vectors with another label.

Vectors become whole numbers, floor(`scale` * x), and scores are their inner products, so
equal scores are exactly equal and smaller ids come first among them. The positives of an
anchor are its best partners with the same label. Each opens a window of scores from `low` to
`high` hundredths of its own, and the best vectors of other labels within it are the negatives.

1. Both halves of the vectors get a codebook, fitted by k-means on a sample of `SAMPLED`
   vectors for each codeword. Every vector falls into the cell of its two codewords. Codebooks
   grow with the fourth root of the table, so that cells and what they hold grow alike.
2. The vectors are sorted by cell and written. Tasks read them in even parts, each of which
   is an index of its own. A crowded cell fills many parts, and no task has to hold it.
3. Anchors go to all parts in blocks of `ANCHORS`. In a part, a heap yields the cells in
   the order of the greatest score that they can hold: the sum, over both halves, of the
   codeword's score and the anchor's length times the codeword's radius there. The visit stops
   when no cell that is left can change a result, and skips cells wholly above all windows.
   Results are therefore those of a comparison with all vectors, whatever the data look like.

Rows without id or label, without a vector, or with a null or non-finite component take no part.
Nor do those with a component so large, over 30,000 for usual lengths, that scores would not
be exact. Vectors of another length than the anchor's are no partners. An id is no partner of
itself; anchors that repeat an id count once, and other rows that repeat one count each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import RunTables

SAMPLED = 100
ANCHORS = 20_000

_FOUND = "anchor_id long, other_id long, score long"


@dataclass
class Anchors:
    """A block of anchors of one length, with the windows that their negatives may lie in."""

    ids: np.ndarray
    labels: pa.Array
    vectors: np.ndarray
    windows: list[list[tuple[int, int]]]


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score, for
    the rows of `vectors` (vec_id, embedding, label) where `anchors` holds."""
    tables = RunTables(vectors.sparkSession, "hard-negatives")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("float"))
    # Components are exact as floats up to 2^24, and sums of their products as doubles up to 2^53.
    largest = F.least(F.lit(2.0**23), F.sqrt(2.0**52 / F.size("embedding")))
    exact = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < largest))
    rows = vectors.where(exact & (F.size("embedding") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        whole.alias("vector"), F.size("embedding").alias("dims"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    rows = tables.write(rows, "rows")
    cells = rows.drop("anchor").mapInArrow(
        partial(_cells, codebooks=_codebooks(rows)), "vec_id long, label string, vector array<float>, dims int, cell_a int, cell_b int"
    )
    order = ["dims", "cell_a", "cell_b", "vec_id"]
    cells = tables.write(cells.repartitionByRange(*order).sortWithinPartitions(*order), "cells")

    chosen = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("dims", "label", "vector")).alias("one"))
    blocks = F.greatest(F.lit(1), F.ceil(F.count("*") / ANCHORS))
    n_blocks = chosen.agg(blocks).first()[0]
    chosen = tables.write(chosen.select("vec_id", "one.*", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block")), "anchors")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    found = []
    for block in range(n_blocks):
        own = chosen.where(F.col("block") == block)
        near = _search(cells, own.withColumn("scores", F.lit(None).cast("array<long>")), partial(_positives, most=positives))
        near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place")
        near = tables.write(near, f"positives-{block}")
        scores = near.groupBy("anchor_id").agg(F.collect_set("score").alias("scores"))
        own = own.join(scores, F.col("vec_id") == F.col("anchor_id"))
        far = _search(cells, own, partial(_negatives, most=negatives), low, high)
        pairs = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")).join(
            far.select("anchor_id", F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score")), "anchor_id"
        )
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
        pairs = pairs.where(F.expr(f"100 * negative_score between {low} * positive_score and {high} * positive_score"))
        pairs = tables.write(pairs.withColumn("rank", rank).where(F.col("rank") <= negatives), f"found-{block}")
        found.append(f"{tables.folder}/found-{block}")
    for name in ("rows", "cells", "anchors", *(f"positives-{block}" for block in range(n_blocks))):
        tables.drop(name)
    result = tables.spark.read.schema(pairs.schema).parquet(*found)
    return result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def _codebooks(rows: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors the codewords of both halves."""
    books = {}
    for dims, n in sorted(tuple(row) for row in rows.groupBy("dims").count().collect()):
        words = max(1, round(n**0.25))
        drawn = F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(n)) < SAMPLED * words
        sample = rows.where((F.col("dims") == dims) & drawn).select("vec_id", "vector").toArrow().sort_by("vec_id")
        vectors = _matrix(sample["vector"].combine_chunks()) if sample.num_rows else np.zeros((1, dims))
        books[dims] = tuple(_codewords(half, words) for half in _halves(vectors))
    return books


def _codewords(vectors: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    words = vectors[np.random.default_rng(3).permutation(len(vectors))[:n]]
    for _ in range(rounds):
        nearest = _nearest(vectors, words)
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.stack([np.bincount(nearest, column, len(words)) for column in vectors.T], axis=1) if vectors.size else words
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


def _nearest(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((words**2).sum(axis=1) - 2 * vectors @ words.T).argmin(axis=1)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for dims in pc.unique(batch["dims"]).to_pylist():
        yield dims, batch.filter(pc.equal(batch["dims"], dims))


def _cells(batches: Iterator[pa.RecordBatch], codebooks: dict) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dims, part in _by_length(batch):
            codes = [_nearest(half, words) for half, words in zip(_halves(_matrix(part["vector"])), codebooks[dims])]
            columns = [*part.columns, *(pa.array(code, pa.int32()) for code in codes)]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "cell_a", "cell_b"])


def _search(cells: DataFrame, anchors: DataFrame, visit: partial, low: int = 0, high: int = 0) -> DataFrame:
    """What `visit` finds for a block of anchors in each part of the vectors."""
    blocks = {}
    rows = anchors.select("vec_id", "label", "vector", "dims", "scores").toArrow().combine_chunks()
    for batch in rows.to_batches():
        for dims, part in _by_length(batch):
            windows = [[(-(-low * s // 100), high * s // 100) for s in scores or ()] for scores in part["scores"].to_pylist()]
            blocks[dims] = Anchors(part["vec_id"].to_numpy(), part["label"], _matrix(part["vector"]), windows)
    shared = cells.sparkSession.sparkContext.broadcast(blocks)
    return cells.mapInArrow(partial(_visit_parts, anchors=shared, visit=visit), _FOUND)


def _visit_parts(batches: Iterator[pa.RecordBatch], anchors: Broadcast, visit: partial) -> Iterator[pa.RecordBatch]:
    """The findings of each anchor are carried from part to part of a task, which narrows the later visits."""
    found = {dims: [{} for _ in block.ids] for dims, block in anchors.value.items()}
    for batch in batches:
        for dims, part in _by_length(batch):
            if dims in found:
                block = anchors.value[dims]
                labels = pc.unique(block.labels)
                own = pc.index_in(block.labels, labels).to_numpy()
                index = CellIndex(part, pc.index_in(part["label"], labels).fill_null(-1).to_numpy(zero_copy_only=False))
                for i, best in enumerate(found[dims]):
                    visit(index, block.vectors[i], block.ids[i], own[i], block.windows[i], best)
    for dims, block in anchors.value.items():
        rows = [(anchor, *pair) for anchor, best in zip(block.ids.tolist(), found[dims]) for pair in set().union(*map(_pairs, best.values()))]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["anchor_id", "other_id", "score"])


def _pairs(best: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int]]:
    return list(zip(best[0].tolist(), best[1].tolist()))


class CellIndex:
    """The vectors of a part by cell; cells are visited in the order of the score that they can reach."""

    def __init__(self, part: pa.RecordBatch, labels: np.ndarray) -> None:
        codes = [part[name].to_numpy() for name in ("cell_a", "cell_b")]
        order = np.lexsort(codes[::-1])
        self.vectors, self.ids, self.labels = _matrix(part["vector"])[order], part["vec_id"].to_numpy()[order], labels[order]
        self.words, self.radii, used = [], [], []
        for half, code in zip(_halves(self.vectors), codes):
            # The means of what the part holds, in place of the codewords, make its radii smaller.
            _, code, counts = np.unique(code[order], return_inverse=True, return_counts=True)
            words = np.stack([np.bincount(code, column) for column in half.T], axis=1) / counts[:, None] if half.size else np.zeros((len(counts), 0))
            radii = np.zeros(len(counts))
            np.maximum.at(radii, code, np.linalg.norm(half - words[code], axis=1))
            self.words.append(words)
            self.radii.append(radii)
            used.append(code)
        starts = np.flatnonzero(np.append(True, (np.diff(used[0]) != 0) | (np.diff(used[1]) != 0)))
        bounds = zip(starts.tolist(), [*starts[1:].tolist(), len(order)])
        self.cells = dict(zip(zip(used[0][starts].tolist(), used[1][starts].tolist()), bounds))

    def visit(self, anchor: np.ndarray, most: float = np.inf) -> Iterator[tuple[float, np.ndarray]]:
        """Groups of rows, each with a bound on its scores and all later ones. Cells are left out if all their scores are over `most`."""
        halves = [half[0] for half in _halves(anchor[None])]
        scores = [words @ half for words, half in zip(self.words, halves)]
        reach = [radii * np.linalg.norm(half) for radii, half in zip(self.radii, halves)]
        orders = [np.argsort(-(s + r)).tolist() for s, r in zip(scores, reach)]
        upper = [(s + r)[order].tolist() for s, r, order in zip(scores, reach, orders)]
        lower = [(s - r)[order].tolist() for s, r, order in zip(scores, reach, orders)]
        heap, rows, bound, wanted = [(-upper[0][0] - upper[1][0], 0, 0)], [], np.inf, 64
        while heap:
            top, i, j = heapq.heappop(heap)
            if j + 1 < len(orders[1]):
                heapq.heappush(heap, (-upper[0][i] - upper[1][j + 1], i, j + 1))
            if not j and i + 1 < len(orders[0]):
                heapq.heappush(heap, (-upper[0][i + 1] - upper[1][0], i + 1, 0))
            cell = self.cells.get((orders[0][i], orders[1][j]))
            # Half a point more than any rounding of the bounds.
            if cell and lower[0][i] + lower[1][j] <= most + 0.5:
                bound = 0.5 - top if not rows else bound
                rows.append(np.arange(*cell))
                if sum(map(len, rows)) >= wanted:
                    yield bound, np.concatenate(rows)
                    rows, wanted = [], 2 * wanted
        if rows:
            yield bound, np.concatenate(rows)


def _merged(best: tuple | None, ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    if best:
        ids, scores = np.concatenate([best[0], ids]), np.concatenate([best[1], scores])
    order = np.lexsort([ids, -scores])[:most]
    return ids[order], scores[order]


def _floor(best: tuple | None, most: int) -> float:
    """The score that a further row needs at least."""
    return best[1][-1] if best and len(best[1]) == most else -np.inf


def _positives(index: CellIndex, anchor: np.ndarray, own_id: int, label: int, windows: list, best: dict, most: int) -> None:
    for bound, rows in index.visit(anchor):
        if bound < _floor(best.get(0), most):
            break
        rows = rows[(index.labels[rows] == label) & (index.ids[rows] != own_id)]
        if len(rows):
            best[0] = _merged(best.get(0), index.ids[rows], (index.vectors[rows] @ anchor).astype(np.int64), most)


def _negatives(index: CellIndex, anchor: np.ndarray, own_id: int, label: int, windows: list, best: dict, most: int) -> None:
    windows = [(low, high) for low, high in windows if low <= high]
    if not windows:
        return
    for bound, rows in index.visit(anchor, max(high for _, high in windows)):
        if all(bound < max(low, _floor(best.get((low, high)), most)) for low, high in windows):
            break
        rows = rows[(index.labels[rows] != label) & (index.ids[rows] != own_id)]
        scores = (index.vectors[rows] @ anchor).astype(np.int64)
        for low, high in windows:
            within = np.flatnonzero((scores >= low) & (scores <= high))
            if len(within):
                best[low, high] = _merged(best.get((low, high)), index.ids[rows[within]], scores[within], most)
