"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import RunTables


def connected_components(edges: DataFrame, tables: RunTables, name: str) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); component is its smallest node.

    Every round links each node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until each component is a star
    around its smallest node; the number of rounds grows with the logarithm of
    the longest path. Only minima per node are gathered, so a node may have any
    number of neighbours. Edges from a node to itself and repeated edges are
    allowed; a node that only such edges mention is its own component.
    """
    pair = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = tables.write(edges.select(*pair).distinct(), f"{name}-0")
    alone, links = pairs.where("a = b").toDF("node", "component"), pairs.where("a <> b")
    rounds, before, now = 0, None, _fingerprint(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), "low")
        rounds += 1
        links = tables.write(lowest.union(smaller).toDF("a", "b").distinct(), f"{name}-{rounds}")
        before, now = now, _fingerprint(links)
        if rounds > 1:
            tables.drop(f"{name}-{rounds - 1}")
    found = links.toDF("node", "component")
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    return found.union(roots).union(alone.join(found.union(roots), "node", "left_anti"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
