"""Partition layout operators keep every row and shape partitions as promised."""

from pyspark.sql import functions as F

from helpers import plan_text, spark_rows
from quarry.operators import layout as L
from quarry.plans import census, trips


def test_hash_partitioning_puts_each_borough_in_one_partition(spark, sf001):
    clean = trips.load_clean(spark, sf001)
    laid = L.repartition_by_key(clean, 50, "pickup_borough")
    assert laid.rdd.getNumPartitions() == 50
    tagged = laid.withColumn("pid", F.spark_partition_id())
    spread = tagged.groupBy("pickup_borough").agg(F.countDistinct("pid").alias("n"))
    assert spread.where("n > 1").count() == 0
    assert spark_rows(laid) == spark_rows(clean)


def test_compaction_merges_without_a_shuffle(spark, sf001):
    clean = trips.load_clean(spark, sf001).repartition(12)
    compacted = L.compact(clean, 4)
    assert compacted.rdd.getNumPartitions() <= 4
    assert "Coalesce" in plan_text(compacted)
    assert spark_rows(compacted) == spark_rows(clean)


def test_rebalance_gives_even_partitions(spark, sf01):
    df = census.census_rebalanced(spark, sf01, 8)
    sizes = [r.num_rows for r in L.partition_profile(df).collect()]
    assert len(sizes) == 8
    assert max(sizes) - min(sizes) <= 0.01 * (sum(sizes) / 8)


def test_partition_profile_counts_every_row(spark, sf001):
    clean = trips.load_clean(spark, sf001)
    profile = L.partition_profile(clean).collect()
    assert sum(r.num_rows for r in profile) == clean.count()
    assert all(r.num_rows > 0 for r in profile)


def test_cached_releases_on_exit(spark):
    df = spark.range(10)
    with L.cached(df) as kept:
        assert kept.is_cached and kept.count() == 10
    assert not df.is_cached


def test_materialize_cuts_lineage_and_keeps_rows(spark, sf001):
    clean = trips.load_clean(spark, sf001)
    kept = L.materialize(clean)
    plan = plan_text(kept)
    assert "Scan parquet" not in plan and "ExistingRDD" in plan
    assert spark_rows(kept) == spark_rows(clean)
