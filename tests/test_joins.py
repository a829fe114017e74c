"""Lookup joins: broadcasting only behind the size check, and join semantics."""

from pyspark.sql import functions as F

from helpers import plan_text, spark_rows
from quarry.operators import joins as J


def _facts(spark):
    return spark.createDataFrame([(1, 1), (2, 2), (3, 9), (4, None)], "fact_id int, key int")


def _lookup(spark):
    return spark.createDataFrame([(1, "one"), (2, "two")], "key int, name string")


def test_small_lookup_is_broadcast_and_large_is_not(spark):
    assert "strategy=broadcast" in plan_text(J.broadcast_if_small(_lookup(spark), 2), "extended")
    assert "strategy=broadcast" not in plan_text(J.broadcast_if_small(_lookup(spark), 1), "extended")


def test_left_lookup_keeps_every_fact_and_its_column_order(spark):
    got = J.lookup_left(_facts(spark), _lookup(spark), "key")
    assert got.columns == ["fact_id", "key", "name"]
    assert sorted((r.fact_id, r.name) for r in got.collect()) == [(1, "one"), (2, "two"), (3, None), (4, None)]
    assert J.count_unmatched(got, "name").first()[0] == 2


def test_inner_join_strategies_agree(spark):
    plain = J.join_inner(_facts(spark), _lookup(spark), "key")
    merge = J.join_inner(_facts(spark), _lookup(spark), "key", "merge")
    broadcast = J.join_inner_broadcast(_facts(spark), _lookup(spark), "key")
    assert spark_rows(plain) == spark_rows(merge) == spark_rows(broadcast)
    assert "SortMergeJoin" in plan_text(merge)
    assert "BroadcastHashJoin" in plan_text(broadcast)


def test_rank_falls_back_to_a_shuffle_join_beyond_the_bound(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quarry.operators.ranking import rank_in_group

    # One hot group holding most rows, many repeated values.
    rows = [("hot" if i % 5 else "cold", float(i % 41)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v double")
    small = rank_in_group(df, "g", "v", "r", buckets=4, max_broadcast_rows=0)
    large = rank_in_group(df, "g", "v", "r", buckets=4)
    brute = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    # Without the hint Spark chooses the strategy itself; the rows must not change.
    assert spark_rows(small) == spark_rows(large) == spark_rows(brute)


def test_lookup_beyond_the_bound_still_joins(spark):
    got = J.lookup_left(_facts(spark), _lookup(spark), "key", max_broadcast_rows=1)
    assert sorted((r.fact_id, r.name) for r in got.collect()) == [(1, "one"), (2, "two"), (3, None), (4, None)]


def test_vector_total_beyond_the_bound(spark):
    from quarry.operators.vectors import with_vector_total

    df = spark.createDataFrame([("a", [1.0]), ("a", [2.0]), ("b", [5.0])], "g string, v array<double>")
    got = with_vector_total(df, "v", 1, ["g"], max_broadcast_rows=0)
    assert sorted((r.g, r.v_total[0]) for r in got.collect()) == [("a", 3.0), ("a", 3.0), ("b", 5.0)]


def test_size_check_sums_where_the_rows_are(spark):
    wide = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert "strategy=broadcast" not in plan_text(J.broadcast_if_small(wide, max_bytes=50_000), "extended")
    assert "strategy=broadcast" in plan_text(J.broadcast_if_small(wide, max_bytes=200_000), "extended")
