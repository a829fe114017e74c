"""Near-duplicate documents: a similarity join of word-shingle sets by chosen paths.

Each document becomes the set of its distinct word shingles. Two documents are
linked when their sets share at least `percent` hundredths of their union, and
linked documents form groups.

1. A minwise sketch of 64 tokens is taken of each set. Documents with equal sets
   are one class from here on, so copies cost nothing further.
2. In each of several independent trees, classes branch by one sketch token a
   level, chosen by the tree. A node of at most `node_limit` classes is compared
   exhaustively by sketch; larger nodes branch on. What a node of the deepest
   level holds shares eight tokens and counts as alike. One sorted pass does the
   whole recursion, as the nodes are runs of the sorted paths.
3. Classes that look alike form candidate groups, and their whole texts are
   fetched. Exact set sizes decide every link. A group that is large is cut into
   blocks, each of which also gets about `REPRESENTATIVES` of the group. Most members are
   linked to each other by these already. Only those that are not yet connected with
   the largest part of their group then meet all blocks. So no task holds a whole
   group, no pair is left out, and the texts sent grow in proportion to the group.

A pair at the threshold stays together for one level with a chance of
`percent` / 100, so `trees` trees miss it with a chance of
(1 - (percent / 100) ** levels) ** trees. At 80 percent and 16 trees that is 10^-7 for
two levels and 10^-5 for three; most nodes are small after one. Comparing by sketch
misses another 10^-6 of such pairs at most.

Null and empty texts, and texts without words, link with nothing. A null id is
never the id of a group with other ids. Rows that repeat an id are treated by
their texts. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.groups import whole_groups
from quarry.llm.storage import RunTables
from quarry.llm.words import NON_SPACE, Words, mix, shingles, slices, split_words
from quarry.operators.joins import broadcast_if_small

SKETCH_TOKENS = 64
LEVELS = 8
#: Sketches may differ by so much more than their sets: over five standard deviations.
SKETCH_SLACK = 0.26
TEXT_BYTES = 8_000_000
BLOCK_SHINGLES = 1_000_000
REPRESENTATIVES = 16

_PATH = 1 + 4 * LEVELS
_CLASS = np.dtype([("path", "u1", _PATH), ("key", "i8"), ("sketch", "u1", SKETCH_TOKENS)])

_rng = np.random.default_rng(20)
_SEEDS = _rng.integers(1, 2**63, (SKETCH_TOKENS, 2), dtype=np.uint64) | np.uint64(1)


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, trees: int = 16, node_limit: int = 256
) -> DataFrame:
    """One row per document: doc_id, text_key (hash of the text), n_shingles,
    component_id (smallest doc_id of its group) and kept (doc_id = component_id)."""
    tables = RunTables(docs.sparkSession, "near-duplicates")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketched = tables.write(
        keyed.mapInArrow(
            partial(_sketches, width=width),
            "doc_id long, text_key long, n_shingles long, set_key long, sketch binary",
        ),
        "sketches",
    )
    classes = sketched.where("set_key is not null").groupBy("set_key").agg(
        F.first(F.struct("doc_id", "text_key", "n_shingles", "sketch")).alias("one")
    )
    classes = tables.write(classes.select("set_key", "one.*"), "classes")
    paths = classes.select("set_key", "sketch").mapInArrow(
        partial(_paths, trees=trees), "path binary, set_key long, sketch binary"
    )
    alike = paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        partial(_alike, least=int((percent / 100 - SKETCH_SLACK) * SKETCH_TOKENS), limit=node_limit),
        "a long, b long",
    )
    groups = connected_components(alike.distinct(), tables, "alike")
    members = tables.write(_members(groups, classes), "members")

    def confirmed(placed: DataFrame) -> DataFrame:
        placed, keys = broadcast_if_small(placed), ["component", "block", "other"]
        same = keyed.doc_id.eqNullSafe(placed.doc_id) & (keyed.text_key == placed.text_key)
        texts = keyed.join(placed, same).select(*keys, "set_key", "text").repartition(*keys).sortWithinPartitions(*keys)
        return texts.mapInArrow(partial(_linked, width=width, percent=percent), "a long, b long")

    links = tables.write(confirmed(_with_representatives(members)), "links")
    found = connected_components(links, tables, "linked")
    apart = tables.write(_apart(members, found), "apart")
    if not apart.isEmpty():
        found = connected_components(links.union(confirmed(apart)), tables, "linked-apart")
    result = tables.write(_per_document(sketched.drop("sketch"), found), "documents")
    tables.keep_only("documents")
    return result


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id; rows and columns as in `docs`.

    Documents without near-duplicates stay. Of rows that repeat an id and its text, one stays.
    """
    tables = RunTables(docs.sparkSession, "kept-documents")
    found = near_duplicates(docs, width, percent).where("group_key is not null")
    # A null id sorts last, so it stays only where its group has no other.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    best = found.groupBy("group_key").agg(F.min(order).alias("best"))
    rows = found.join(best, "group_key").groupBy("doc_id", "text_key")
    rows = rows.agg(F.max(order == F.col("best")).alias("stays"), F.count("*").alias("copies"))
    changed = tables.write(rows.where("not stays or copies > 1"), "changed")

    keyed = docs.withColumn("_text_key", F.xxhash64("text"))

    def same(other: DataFrame) -> Column:
        return keyed.doc_id.eqNullSafe(other.doc_id) & (keyed._text_key == other.text_key)

    repeated = changed.where("stays")
    untouched = keyed.join(broadcast_if_small(changed), same(changed), "left_anti")
    once = keyed.join(broadcast_if_small(repeated), same(repeated), "left_semi")
    return untouched.union(once.dropDuplicates(["doc_id", "_text_key"])).drop("_text_key")


def _members(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Every class of a candidate group, with its block and the number of blocks and members of the group."""
    members = groups.join(classes.drop("sketch"), F.col("node") == F.col("set_key"))
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int")
    sizes = members.groupBy("component").agg(blocks.alias("blocks"), F.count("*").alias("members"))
    own = F.pmod(F.xxhash64("set_key", F.lit(1)), "blocks").cast("int")
    columns = ["doc_id", "text_key", "set_key", "n_shingles", "component", "blocks", "members"]
    return members.join(broadcast_if_small(sizes), "component").select(*columns, own.alias("own"))


def _with_representatives(members: DataFrame) -> DataFrame:
    """Every class in its block, and some in all blocks of their group."""
    chosen = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("set_key", F.lit(2)), "members") < REPRESENTATIVES)
    block = F.explode(F.when(chosen, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own")))
    return members.select("doc_id", "text_key", "set_key", "component", block.alias("block"), F.lit(-1).alias("other"))


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Of groups in several blocks, what is not connected with their largest part: it
    meets all members, in blocks of its own and of the group."""
    split = members.where("blocks > 1").join(found.toDF("set_key", "part"), "set_key", "left")
    split = split.withColumn("part", F.coalesce("part", "set_key"))
    parts = split.groupBy("component", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("n", "part", "shingles")).alias("largest")
    rest = parts.groupBy("component").agg(largest, F.sum("shingles").alias("all")).select(
        "component", F.col("largest.part").alias("main"),
        F.ceil((F.col("all") - F.col("largest.shingles")) / BLOCK_SHINGLES).cast("int").alias("others"),
    ).where("others > 0")
    rows = split.join(broadcast_if_small(rest), "component")
    its_block = F.array(F.pmod(F.xxhash64("set_key", F.lit(3)), "others").cast("int"))
    every = F.sequence(F.lit(0), F.col("others") - 1)
    columns = ["doc_id", "text_key", "set_key", "component"]
    # What is apart goes to every block of the group; in its own block it meets all that is apart as well.
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    copies = rows.where("part <> main").select(*columns, everywhere, its_block.alias("into"), "own")
    mains = rows.select(*columns, F.col("own").alias("block"), every.alias("into"), "own")
    return copies.union(mains).select(*columns, "block", F.explode("into").alias("other")).distinct()


def _per_document(rows: DataFrame, found: DataFrame) -> DataFrame:
    grouped = rows.join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
    grouped = grouped.withColumn("group_key", F.coalesce("component", "set_key"))
    lowest = grouped.groupBy("group_key").agg(F.min("doc_id").alias("lowest")).where("group_key is not null")
    component = F.coalesce("lowest", "doc_id")
    return grouped.join(lowest, "group_key", "left").select(
        "doc_id",
        "text_key",
        "group_key",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def _sets(texts: pa.Array, width: int) -> Words:
    """The distinct shingles of each text, sorted."""
    runs = shingles(split_words(texts, NON_SPACE), width)
    codes, starts = runs.codes, runs.row_starts
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        codes[begin:end].sort()
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    new[starts[starts < len(codes)]] = True
    return Words(codes[new], np.concatenate([[0], np.cumsum(new)])[starts])


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        sets = _sets(batch["text"], width)
        sizes = np.diff(sets.row_starts)
        full = np.flatnonzero(sizes)
        keys = np.zeros(len(sizes), np.uint64)
        sketch = np.zeros((len(sizes), SKETCH_TOKENS), ">u4")
        if len(full):
            starts = sets.row_starts[full]
            keys[full] = mix(np.add.reduceat(mix(sets.codes + np.uint64(1)), starts))
            for i, (a, b) in enumerate(_SEEDS):
                tokens = ((sets.codes ^ a) * b >> np.uint64(32)).astype(np.uint32)
                sketch[full, i] = np.minimum.reduceat(tokens, starts)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].cast(pa.int64()),
                batch["text_key"],
                pa.array(sizes),
                pa.array(keys.view(np.int64), mask=sizes == 0),
                _binary(sketch.view(np.uint8)),
            ],
            ["doc_id", "text_key", "n_shingles", "set_key", "sketch"],
        )


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a byte matrix as one binary value."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    data = pa.py_buffer(np.ascontiguousarray(rows))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), data])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Binary values of one length as a byte matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _paths(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    """The path of each class in each tree: the tree, then its tokens for all levels."""
    rng = np.random.default_rng(7)
    chosen = [[tree, *rng.permutation(np.delete(np.arange(SKETCH_TOKENS), tree))[: LEVELS - 1]] for tree in range(trees)]
    for batch in batches:
        sketch = _matrix(batch["sketch"], 4 * SKETCH_TOKENS).reshape(-1, SKETCH_TOKENS, 4)
        for tree in range(trees):
            path = np.empty((len(sketch), _PATH), np.uint8)
            path[:, 0] = tree
            path[:, 1:] = sketch[:, chosen[tree]].reshape(len(sketch), -1)
            columns = [_binary(path), batch["set_key"], _binary(sketch[:, :, 3])]
            yield pa.RecordBatch.from_arrays(columns, ["path", "set_key", "sketch"])


def _alike(batches: Iterator[pa.RecordBatch], least: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Links between classes that look alike, out of rows sorted by path."""
    held, most = np.zeros(0, _CLASS), 100 * limit
    for batch in batches:
        rows = np.empty(batch.num_rows, _CLASS)
        rows["path"], rows["key"] = _matrix(batch["path"], _PATH), batch["set_key"].to_numpy()
        rows["sketch"] = _matrix(batch["sketch"], SKETCH_TOKENS)
        held = np.concatenate([held, rows])
        if not len(held):
            continue
        # The last node may go on in the next batch. Where it is too large to wait, it branches anyway.
        for level in range(1, LEVELS + 1):
            end = _nodes(held, level)[-1]
            if len(held) - end <= most:
                break
        yield _compare(held[:end], least, limit)
        held = held[end:]
        if len(held) > most:
            yield _edges([held["key"]], [np.full(len(held), held["key"][0])])
            held = held[:1]
    yield _compare(held, least, limit)


def _nodes(rows: np.ndarray, level: int) -> np.ndarray:
    """Where the nodes of a level begin."""
    path = rows["path"][:, : 1 + 4 * level]
    return np.concatenate([[0], np.flatnonzero((path[1:] != path[:-1]).any(axis=1)) + 1])


def _compare(rows: np.ndarray, least: int, limit: int) -> pa.RecordBatch:
    ones, others, open_nodes = [], [], [(0, len(rows), 1)]
    while open_nodes:
        low, high, level = open_nodes.pop()
        begins = low + _nodes(rows[low:high], level)
        ends = np.append(begins[1:], high)
        for i in np.flatnonzero(ends - begins > 1):
            begin, end = int(begins[i]), int(ends[i])
            if end - begin > limit and level < LEVELS:
                open_nodes.append((begin, end, level + 1))
                continue
            keys = rows["key"][begin:end]
            first = np.zeros(len(keys), int) if end - begin > limit else _groups(rows["sketch"][begin:end], least)
            linked = np.flatnonzero(first != np.arange(len(keys)))
            if len(linked):
                ones.append(keys[linked])
                others.append(keys[first[linked]])
    return _edges(ones, others)


def _groups(sketches: np.ndarray, least: int) -> np.ndarray:
    """For each sketch the first one that it reaches through sketches with `least` tokens in common."""
    if len(sketches) == 2:
        return np.array([0, 0 if np.count_nonzero(sketches[0] == sketches[1]) >= least else 1])
    alike = (sketches[:, None] == sketches[None]).sum(axis=2) >= least
    first, before = np.arange(len(sketches)), None
    while not np.array_equal(first, before):
        before, first = first, np.where(alike, first, len(first)).min(axis=1)
    return first


def _edges(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (a, b)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each class to the first of its group, by whole sets; rows are sorted by group."""
    for table, bounds in whole_groups(batches, ["component", "block", "other"]):
        sets = _sets(table["text"].combine_chunks(), width)
        keys = table["set_key"].to_numpy()
        first = np.concatenate([a + _exact_groups(sets, a, b, percent) for a, b in zip(bounds[:-1], bounds[1:])])
        yield _edges([keys], [keys[first]])


def _exact_groups(sets: Words, begin: int, end: int, percent: int) -> np.ndarray:
    """For each set from `begin` to `end` the first of those that it reaches through links.

    A set that has been reached is compared only with those that have not, so a
    group in which all are alike takes about one comparison for each.
    """
    starts = sets.row_starts[begin : end + 1] - sets.row_starts[begin]
    _, tokens = np.unique(sets.codes[sets.row_starts[begin] : sets.row_starts[end]], return_inverse=True)
    sizes, present = np.diff(starts), np.zeros(len(tokens) + 1, np.int64)
    first, waiting = np.arange(end - begin), np.arange(end - begin)
    while len(waiting):
        root, waiting = waiting[0], waiting[1:]
        reached = [root]
        while reached and len(waiting):
            one = reached.pop()
            own = tokens[starts[one] : starts[one + 1]]
            present[own] = 1
            near = waiting[100 * np.minimum(sizes[waiting], sizes[one]) >= percent * np.maximum(sizes[waiting], sizes[one])]
            if 4 * len(near) > len(sizes):
                shared = np.add.reduceat(present[tokens], starts[:-1])[near]
            else:
                shared = np.array([present[tokens[starts[i] : starts[i + 1]]].sum() for i in near], np.int64)
            present[own] = 0
            new = near[100 * shared >= percent * (sizes[near] + sizes[one] - shared)]
            first[new] = root
            reached.extend(new.tolist())
            waiting = np.setdiff1d(waiting, new, assume_unique=True)
    return first
