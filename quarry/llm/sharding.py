"""Sharding by a weighted hash tree of regions, racks and shards.

A key descends the tree: at each node every child draws a number from the hash
of the key and the child's name, scaled by the child's weight, and the smallest
draw wins. A child thus gets keys in proportion to its weight. A change of
weights moves keys only into or out of the subtrees that change; a shard that
comes in a region of its own takes keys only into itself.

Everything is a column expression. Rows with a null key share one place, as do rows that
repeat one. Columns of the rows that are named like those added here are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import RunTables


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """`shards` shards in each of `racks` racks in each of `regions` regions, numbered from 0."""
    places = [(r, k) for r in range(regions) for k in range(racks) for _ in range(shards)]
    return [Shard(f"region-{r}", f"rack-{k}", i) for i, (r, k) in enumerate(places)]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region-of-{number}", "rack-0", number, weight)]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that `key` descends to."""
    return _descend(key, "", sorted(tree), 0)


def _descend(key: Column, path: str, shards: Sequence[Shard], level: int) -> Column:
    if level == 3:
        return F.lit(shards[0].number)
    children = [(f"{path}/{name}", list(own)) for name, own in groupby(shards, key=lambda s: s[level])]
    below = [_descend(key, name, own, level + 1) for name, own in children]
    if len(children) == 1:
        return below[0]
    draws = [
        F.struct(_draw(key, name, sum(s.weight for s in own)).alias("draw"), F.lit(i).alias("child"))
        for i, (name, own) in enumerate(children)
    ]
    winner, chosen = F.least(*draws)["child"], None
    for i, shard in enumerate(below):
        chosen = F.when(winner == i, shard) if chosen is None else chosen.when(winner == i, shard)
    return chosen


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential variable with rate `weight`, fixed by the key and the name."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def place(rows: DataFrame, key: str, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """`rows` with shard, slot (a place in its shard, without gaps from 0) and
    grown_shard, the shard after a change to the tree `grown`.

    Slots are counted in blocks, one for each task that writes the rows, and
    shifted by the rows of earlier blocks, so no shard has to fit into one task.
    """
    others = [name for name in rows.columns if name not in ("shard", "slot", "grown_shard")]
    placed = rows.select(
        *others,
        F.col(key).alias("_key"),
        shard_of(F.col(key), tree).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"),
        F.spark_partition_id().alias("_block"),
    )
    placed = RunTables(rows.sparkSession, "shards").write(placed, "placed")
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows")).select(
        "shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_key")) - 1
    slots = placed.withColumn("_within", within).join(offsets, ["shard", "_block"])
    return slots.select(*others, "shard", (F.col("_offset") + F.col("_within")).alias("slot"), "grown_shard")
