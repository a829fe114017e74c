"""Near-duplicate vectors: links of high cosine similarity, found by NN-descent.

Rows with equal vectors are one class, so copies cost nothing further.

1. A first neighbour graph comes from sorting the classes by the signs of random
   projections, several times over, and comparing each with those around it.
2. More such orders follow until they would bring together nearly all linked pairs.
   Two vectors at the threshold meet in an order with a chance that depends on how
   crowded their surroundings are, so the number needed grows with the table. It is
   measured on made-up partners, exactly at the threshold, of a sample of vectors with
   links and one of vectors without, and so also where links are rare or absent.
3. In each round, the neighbours of a class, and the classes that it is a
   neighbour of, meet at it and are compared with each other. Each keeps its
   `neighbours` best. Every similarity at or over the threshold that turns up is
   kept as a link, whether or not it fits into a list.
4. Links join classes to groups. A list in which all entries pass the threshold
   is saturated: it may have more links than it can hold. Such lists are enlarged
   to the whole group, which is compared in blocks, so no task holds all of it
   and the counts of links are exact within groups. Blocks are as large as tasks can
   hold, and within a task they are compared tile by tile.
5. About `AUDITED` of all vectors and as many of those with links are compared with all
   others. While less than `recall` of their links lie within the groups, the search goes
   on with more orders and longer lists.

Rows that repeat a vec_id are vectors of their own. Cosines are taken in double
precision. Null and zero vectors and those with null or non-finite components link
with nothing, nor do vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.groups import starts_of, whole_groups
from quarry.llm.storage import RunTables

ORDERS = 4
PLANES = 48
AROUND = 256
BLOCK = 1024
#: Bytes of vectors in double precision in one block of a group.
GROUP_BYTES = 48_000_000
AUDITED = 200
PARTNERED = 1000

_FOUND = "a long, b long, similarity double"


def near_vectors(
    vectors: DataFrame, threshold: float = 0.95, neighbours: int = 8, rounds: int = 2, recall: float = 0.99
) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors with a cosine of at least
    `threshold`), component_id (smallest vec_id reachable by links) and kept (vec_id = component_id)."""
    tables = RunTables(vectors.sparkSession, "near-vectors")
    usable = F.coalesce(_usable(vectors), F.lit(False))
    keyed = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("key"))
    classes = keyed.where("key is not null").groupBy("key").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    classes = tables.write(classes, "classes")

    compare = partial(_neighbours, threshold=threshold, most=neighbours)
    ordered = _in_orders(classes, range(ORDERS), set(), threshold)
    found = tables.write(ordered.mapInArrow(partial(_around, compare=compare, width=AROUND), _FOUND), "round-0")
    links, lists, done, orders = found.where("similarity is null"), tables.write(_best(found, neighbours), "lists-0"), 0, ORDERS
    while True:
        compare = partial(_neighbours, threshold=threshold, most=0)
        apart = _partnered(lists, threshold)
        missed = [(1 - recall) * len(keys) for keys in apart]
        while any(len(keys) > most for keys, most in zip(apart, missed)):
            ordered = _in_orders(classes, range(orders, orders + ORDERS), set().union(*apart), threshold)
            met = tables.write(ordered.mapInArrow(partial(_around, compare=compare, width=BLOCK), _FOUND), f"orders-{orders}")
            links = links.union(met.where("a <> b"))
            together = {row.a for row in met.where("a = b").select("a").distinct().collect()}
            apart, orders = [keys - together for keys in apart], orders + ORDERS
        for done in range(done + 1, done + 1 + rounds):
            compare = partial(_neighbours, threshold=threshold, most=neighbours)
            found = tables.write(_meetings(lists, classes).mapInArrow(partial(_at_hubs, compare=compare), _FOUND), f"round-{done}")
            links = links.union(found.where("similarity is null"))
            lists = tables.write(_best(lists.union(found), neighbours), f"lists-{done}")
        groups = connected_components(links.select("a", "b"), tables, f"groups-{done}")
        grouped = classes.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("grouped", F.col("component").isNotNull())
        grouped = tables.write(grouped.withColumn("component", F.coalesce("component", "key")), f"grouped-{done}")
        if _audit(grouped, threshold) >= recall:
            break
        neighbours *= 2

    counts = _in_blocks(grouped).mapInArrow(partial(_count, threshold=threshold), "key long, linked long")
    counts = counts.groupBy("key").agg(F.sum("linked").alias("linked"))
    known = grouped.drop("embedding").join(counts, "key", "left")
    rows = keyed.drop("embedding").join(known, "key", "left")
    lowest = rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("lowest"))
    component = F.coalesce("lowest", "vec_id")
    result = rows.join(lowest, "component", "left").select(
        "vec_id",
        (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
    result = tables.write(result, "vectors")
    tables.keep_only("vectors")
    return result


def _usable(vectors: DataFrame) -> Column:
    """Whether all components are finite and one is not zero; null instead of false is possible."""
    least, most = F.array_min("embedding"), F.array_max("embedding")
    infinity = F.lit(float("inf")).cast(vectors.schema["embedding"].dataType.elementType)
    # The greatest component is NaN if any is. A search without success gives null if any component is null.
    return ~F.array_contains("embedding", infinity) & (least > -infinity) & (most < infinity) & ((least != 0) | (most != 0))


def _kind(df: DataFrame) -> str:
    return df.schema["embedding"].dataType.simpleString()


def _in_orders(classes: DataFrame, orders: range, partnered: set[int], threshold: float) -> DataFrame:
    """The classes sorted in each of `orders`, and among them the places of partners made up for some."""
    rows = classes.select("key", "embedding", F.size("embedding").alias("dims")).mapInArrow(
        partial(_orders, orders=orders, partnered=np.array(sorted(partnered), np.int64), threshold=threshold),
        f"dims int, nth int, code long, key long, embedding {_kind(classes)}",
    )
    return rows.repartitionByRange("dims", "nth", "code", "key").sortWithinPartitions("dims", "nth", "code", "key")


def _partnered(lists: DataFrame, threshold: float) -> list[set[int]]:
    """Samples of the classes with links and of those without. Those with saturated lists are left to the descent."""
    ends = lists.groupBy("a").agg(F.min("similarity").alias("least"), F.max("similarity").alias("most"))
    ends = ends.where(F.col("least") < threshold)
    kinds = (ends.where(F.col("most") >= threshold), ends.where(F.col("most") < threshold))
    return [{row.a for row in kind.orderBy(F.xxhash64("a", F.lit(3))).limit(PARTNERED).select("a").collect()} for kind in kinds]


def _best(found: DataFrame, neighbours: int) -> DataFrame:
    """The `neighbours` most similar of each class."""
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    # Rounded, a pair that was found several times has one place, so the lists are cut before the shuffle.
    pairs = found.where("similarity is not null").withColumn("similarity", F.round("similarity", 12))
    pairs = pairs.withColumn("place", F.dense_rank().over(best)).where(F.col("place") <= neighbours)
    return pairs.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))


def _meetings(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """At each class (hub), itself and its neighbours both ways, with the least similarity that improves their lists."""
    bars = lists.groupBy("a").agg(F.min("similarity").alias("bar")).withColumnRenamed("a", "key")
    pairs = lists.select(F.col("a").alias("hub"), F.col("b").alias("key")).union(lists.select("b", "a"))
    pairs = pairs.union(lists.select("a", "a")).distinct()
    members = classes.select("key", "embedding").join(bars, "key")
    return pairs.join(members, "key").select("hub", "key", "bar", "embedding").repartition("hub").sortWithinPartitions("hub")


def _in_blocks(grouped: DataFrame) -> DataFrame:
    """The classes of every group with others, once for each pair of blocks that they are part of."""
    sizes = grouped.groupBy("component").agg(F.count("*").alias("size"), F.max(F.size("embedding")).alias("dims")).where("size > 1")
    blocks = F.ceil(F.col("size") * F.col("dims") * 8 / GROUP_BYTES).cast("int")
    own, other = F.pmod(F.xxhash64("key", F.lit(1)), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = grouped.join(sizes.select("component", blocks.alias("blocks")), "component")
    rows = rows.select("component", "key", "copies", "embedding", own.alias("own"), other.alias("other"))
    rows = rows.withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")}).drop("other")
    keys = ["component", "block_a", "block_b"]
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _orders(
    batches: Iterator[pa.RecordBatch], orders: range, partnered: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Each class in each of `orders`, by the signs of its projections; partners have no embedding."""
    for batch in batches:
        for size in np.unique(batch["dims"].to_numpy()).tolist():
            part = batch.filter(pa.compute.equal(batch["dims"], size))
            unit, keys = _unit(part["embedding"]), part["key"].to_numpy()
            chosen = np.flatnonzero(np.isin(keys, partnered))
            partners = [_partner(unit[i], int(keys[i]), threshold) for i in chosen]
            unit, keys = np.concatenate([unit, np.reshape(partners, (-1, size))]), np.concatenate([keys, keys[chosen]])
            embedding = pa.concat_arrays([part["embedding"], pa.nulls(len(chosen), part["embedding"].type)])
            dims = pa.array(np.full(len(keys), size, np.int32))
            for nth in orders:
                planes = np.random.default_rng([nth, size]).standard_normal((size, PLANES))
                code = (unit @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64))
                columns = [dims, pa.array(np.full(len(code), nth, np.int32)), pa.array(code), pa.array(keys), embedding]
                yield pa.RecordBatch.from_arrays(columns, ["dims", "nth", "code", "key", "embedding"])


def _partner(unit: np.ndarray, key: int, threshold: float) -> np.ndarray:
    """A vector whose cosine with `unit` is the threshold, the same one for a key each time."""
    aside = np.random.default_rng(key % 2**64).standard_normal(len(unit))
    aside -= (aside @ unit) * unit
    return threshold * unit + np.sqrt(max(0, 1 - threshold**2)) * aside / max(np.linalg.norm(aside), 1e-9)


def _around(batches: Iterator[pa.RecordBatch], compare: partial, width: int) -> Iterator[pa.RecordBatch]:
    """Compare `width` classes at a time. A class that meets its partner is given as a pair with itself."""
    for batch in batches:
        bounds = np.append(starts_of(batch, ["dims", "nth"]), batch.num_rows)
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            for at in range(begin, end, width):
                part = batch.slice(at, min(width, end - at))
                real = part.filter(part["embedding"].is_valid())
                keys = real["key"].to_numpy()
                met = np.intersect1d(keys, part.filter(part["embedding"].is_null())["key"].to_numpy())
                found = [(met, met, np.full(len(met), np.nan))]
                if len(keys):
                    found.append(compare(keys[None], _unit(real["embedding"])[None]))
                yield _pairs(found)


def _at_hubs(batches: Iterator[pa.RecordBatch], compare: partial) -> Iterator[pa.RecordBatch]:
    """Compare what meets at each hub; a hub with very many meets them in parts."""
    for batch in batches:
        bounds = np.append(starts_of(batch, ["hub"]), batch.num_rows).tolist()
        parts = [(at, min(at + BLOCK, end)) for begin, end in zip(bounds[:-1], bounds[1:]) for at in range(begin, end, BLOCK)]
        begins, ends = np.array(parts, int).reshape(-1, 2).T
        # One more row, without direction, fills up hubs to a common width.
        keys, bars = np.append(batch["key"].to_numpy(), 0), np.append(batch["bar"].to_numpy(), np.inf)
        sizes, found = pa.compute.list_value_length(batch["embedding"]).to_numpy(), []
        widths = -(-(ends - begins) // 8) * 8
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            unit = np.zeros((len(keys), size))
            unit[same] = _unit(batch["embedding"].take(pa.array(same)))
            for width in np.unique(widths[sizes[begins] == size]).tolist():
                hubs = np.flatnonzero((sizes[begins] == size) & (widths == width))
                rows = begins[hubs, None] + np.arange(width)
                rows[rows >= ends[hubs, None]] = len(keys) - 1
                step = max(1, BLOCK**2 // width**2)
                for at in range(0, len(rows), step):
                    some = rows[at : at + step]
                    found.append(compare(keys[some], unit[some], bars[some]))
        yield _pairs(found)


def _neighbours(keys: np.ndarray, unit: np.ndarray, bars: np.ndarray | None = None, *, threshold: float, most: int) -> tuple:
    """Of each group of vectors that meet: for each its best others above its bar, and links (without a
    similarity). Groups of one width are stacked; rows without direction are no members."""
    near, width = unit @ unit.transpose(0, 2, 1), keys.shape[1]
    void = ~unit.any(axis=2)
    near[void] = near.transpose(0, 2, 1)[void] = near[:, np.arange(width), np.arange(width)] = -2
    group, row, other = np.nonzero(near >= threshold)
    row, other = row + group * width, other + group * width
    begins, first, before = np.flatnonzero(np.diff(row, prepend=-1)), np.arange(keys.size), None
    while len(row) and not np.array_equal(first, before):
        before, first = first, first.copy()
        first[row[begins]] = np.minimum(before[row[begins]], np.minimum.reduceat(before[other], begins))
    most = min(most, width - 1)
    best = np.argpartition(-near, most - 1, axis=2)[:, :, :most] if most > 0 else np.zeros((*keys.shape, 0), int)
    similarity = np.take_along_axis(near, best, axis=2)
    better = similarity > (-2 if bars is None else bars[:, :, None])
    group, row, _ = np.nonzero(better)
    joined = np.flatnonzero(first != np.arange(keys.size))
    return (
        np.concatenate([keys[group, row], keys.ravel()[joined]]),
        np.concatenate([keys[group, best[better]], keys.ravel()[first[joined]]]),
        np.concatenate([similarity[better], np.full(len(joined), np.nan)]),
    )


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    kinds = (np.int64, np.int64, np.float64)
    columns = [np.concatenate([np.zeros(0, kind), *(f[i] for f in found)]) for i, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays([pa.array(c, from_pandas=True) for c in columns], ["a", "b", "similarity"])


def _count(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """For each class the vectors of the other block, or of its own, that it is linked with."""
    for table, bounds in whole_groups(batches, ["component", "block_a", "block_b"]):
        linked = np.zeros(table.num_rows, np.int64)
        keys, copies, own = (table[c].to_numpy() for c in ("key", "copies", "own"))
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            unit = _unit(table["embedding"].slice(begin, end - begin))
            across = table["block_a"][begin].as_py() != table["block_b"][begin].as_py()
            tiles = [slice(at, min(at + BLOCK, end)) for at in range(begin, end, BLOCK)]
            for one in tiles:
                for other in tiles:
                    near = unit[one.start - begin : one.stop - begin] @ unit[other.start - begin : other.stop - begin].T >= threshold
                    if across:
                        near &= own[one][:, None] != own[other]
                    elif one == other:
                        np.fill_diagonal(near, False)
                    linked[one] += near @ copies[other]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(linked)], ["key", "linked"])


def _audit(grouped: DataFrame, threshold: float) -> float:
    """The share of the links of a sample of classes that lie within the groups."""
    sizes = grouped.agg(F.count("*"), F.count_if("grouped")).first()
    chosen = [F.pmod(F.xxhash64("key", F.lit(2)), F.lit(max(1, size))) < AUDITED for size in sizes]
    sample = grouped.where(chosen[0] | (F.col("grouped") & chosen[1])).select("key", "component", "embedding").collect()
    tests: dict[int, list] = {}
    for row in sample:
        tests.setdefault(len(row.embedding), []).append(row)
    found = grouped.select("key", "component", "embedding").mapInArrow(
        partial(_audited, tests=tests, threshold=threshold), "links long, within long"
    )
    links, within = found.agg(F.sum("links"), F.sum("within")).first()
    # Without any link among all these, the partners alone vouch for the search.
    return within / links if links else 1.0


def _audited(batches: Iterator[pa.RecordBatch], tests: dict[int, list], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = within = 0
        sizes = pa.compute.list_value_length(batch["embedding"]).to_numpy()
        for size, rows in tests.items():
            part = batch.filter(pa.array(sizes == size))
            if part.num_rows:
                ours = _unit(pa.array([row.embedding for row in rows]))
                near = ours @ _unit(part["embedding"]).T >= threshold
                near &= np.array([[row.key] for row in rows]) != part["key"].to_numpy()
                links += int(near.sum())
                within += int((near & (np.array([[row.component] for row in rows]) == part["component"].to_numpy())).sum())
        yield pa.RecordBatch.from_pydict({"links": pa.array([links]), "within": pa.array([within])})
