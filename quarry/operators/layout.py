"""Partition layout: profiles, hash and round-robin repartitioning, compaction, caching."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that one task sorts or hashes at once, where a job deals them out itself.
ROWS_PER_PARTITION = 500_000


def partitions_for(df: DataFrame) -> int:
    """The partitions that hold about ROWS_PER_PARTITION rows of `df` each; at least one per core.

    The rows are counted for it. A task's memory then stays the same however many there are.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_PARTITION))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition (partition_id, num_rows), by partition id.

    A lopsided profile points at a skewed key or a bad file layout.
    """
    return (
        df.groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .orderBy("partition_id")
    )


def repartition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into `n` partitions by `keys`.

    All rows of one key land in one partition, so a low-cardinality key fills
    at most as many partitions as it has values; use `rebalance` for balance.
    """
    return df.repartition(n, *keys)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over exactly `n` partitions of near-equal size."""
    return df.repartition(n)


def compact(df: DataFrame, n: int = 4) -> DataFrame:
    """Merge existing partitions down to at most `n`, without a shuffle."""
    return df.coalesce(n)


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors share for checkpoints, made known to Spark.

    It is the one that spark.checkpoint.dir names. Where that is unset, a session
    that runs in one process gets a new folder on its own machine; on a cluster
    such a folder would not be shared, so the job stops instead.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if re.fullmatch(r"local(\[[^\]]*\])?", sc.master) is None:
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage, for results read several times.

    The rows are written as a reliable checkpoint into the session's
    checkpoint folder (see `checkpoint_folder`), so later readers and
    recomputations after a lost executor start from there.
    """
    checkpoint_folder(df.sparkSession)
    # Cached first so that writing the checkpoint does not compute the rows twice.
    kept = df.persist()
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep `df` cached (memory and disk) for several actions, then release it."""
    df.cache()
    try:
        yield df
    finally:
        df.unpersist()
