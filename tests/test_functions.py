"""Column functions and exact measures on small hand-built rows, odd values included."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from quarry.functions import measures as M
from quarry.functions import trips as TF
from quarry.functions.udfs import fare_tier_pandas, fare_tier_udf


def _values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_distance_bands(spark):
    assert _values(spark, [0.99, 1.0, 5.0, 15.0, None, float("nan")], "x double", TF.distance_band4("x")) == [
        "Short", "Medium", "Long", "Very Long", "Very Long", "Very Long"]
    assert _values(spark, [4.99, 5.0, 15.0, 3.0], "x double", TF.distance_band3("x")) == [
        "Short", "Medium", "Long", "Short"]


def test_fare_tiers_agree_except_on_missing_values(spark):
    fares = [4.99, 5.0, 15.0, 30.0, None, float("nan")]
    df = spark.createDataFrame([(f,) for f in fares], "fare_amount double")
    rows = df.select(
        TF.fare_tier().alias("builtin"), fare_tier_udf().alias("row"), fare_tier_pandas().alias("batch")
    ).collect()
    assert [r.builtin for r in rows] == ["Low", "Standard", "High", "Premium", "Premium", "Premium"]
    assert [r.row for r in rows] == ["Low", "Standard", "High", "Premium", "Unknown", "Premium"]
    assert [r.batch for r in rows] == ["Low", "Standard", "High", "Premium", "Unknown", "Unknown"]


def test_tip_pct_rounds_half_up_and_tolerates_zero_fare(spark):
    df = spark.createDataFrame([(1.0, 3.0), (None, 10.0), (1.0, 0.0), (1.0, 8.0)], "tip double, fare double")
    assert [r[0] for r in df.select(TF.tip_pct("tip", "fare")).collect()] == [33.33, None, None, 12.5]


def test_weekend_and_airport_flags(spark):
    days = [datetime(2024, 1, d, 12) for d in (5, 6, 7, 8)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    assert [r[0] for r in df.select(TF.is_weekend("ts")).collect()] == [False, True, True, False]
    pairs = spark.createDataFrame([(132, None), (1, None), (1, 2), (5, 138)], "pu int, do int")
    assert [r[0] for r in pairs.select(TF.is_airport_trip("pu", "do")).collect()] == [True, None, False, True]


def test_binary_label_is_exact_after_trimming(spark):
    # Made-up income texts, including a later-release spelling with a period.
    df = spark.createDataFrame([(" >50K",), (">50K.",), (None,), (" <=50K",)], "income string")
    got = df.select(TF.binary_label(F.trim("income"))).collect()
    assert [r[0] for r in got] == [1, 0, None, 0]


def test_modulo_key_keeps_the_sign(spark):
    assert _values(spark, [142, -3, 99], "age int", TF.modulo_key("age", 100)) == [42, -3, 99]


def test_exact_measures_round_half_up_and_propagate_nan(spark):
    df = spark.createDataFrame(
        [("a", 1.01), ("a", 1.0), ("n", -1.01), ("n", -1.0), ("b", 0.1), ("b", 0.2),
         ("c", float("nan")), ("c", 1.0), ("d", None), ("h", 1e20), ("h", 1.0)],
        "g string, x double",
    )
    got = {
        r.g: r
        for r in df.groupBy("g").agg(
            M.exact_sum("x").alias("s"), M.exact_mean("x").alias("m"), M.exact_sum_rounded("x").alias("r")
        ).collect()
    }
    # Means of 1.005 and -1.005 round half-up, away from zero.
    assert (got["a"].s, got["a"].m) == (2.01, 1.01)
    assert (got["n"].s, got["n"].m) == (-2.01, -1.01)
    # 0.1 + 0.2 is 0.30000000000000004 in doubles; in cents it is 0.3.
    assert got["b"].s == 0.3 and got["b"].m == 0.15 and got["b"].r == 0.3
    assert math.isnan(got["c"].s) and math.isnan(got["c"].m)
    assert got["d"].s is None and got["d"].m is None
    # Values beyond cent resolution fall back to a double sum.
    assert got["h"].s == 1e20 and got["h"].m == 5e19


def test_exact_sums_do_not_depend_on_partitioning(spark):
    values = [((i * 7919) % 100003) / 100.0 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    sums = {df.repartition(n).agg(M.exact_sum("x")).first()[0] for n in (1, 3, 17)}
    assert sums == {round(sum(round(v * 100) for v in values) / 100, 2)}


def test_exact_sum_of_infinities(spark):
    inf = float("inf")
    df = spark.createDataFrame([("p", inf), ("p", 1.0), ("q", inf), ("q", -inf)], "g string, x double")
    got = {r.g: r.s for r in df.groupBy("g").agg(M.exact_sum("x").alias("s")).collect()}
    assert got["p"] == inf and math.isnan(got["q"])


def test_percentage_of_zero_whole_is_null(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (2, 3)], "p long, w long")
    assert [r[0] for r in df.select(M.percentage("p", "w")).collect()] == [33.33, None, 66.67]


def test_sums_of_many_huge_amounts(spark):
    df = spark.range(3000).select(F.lit(8e13).alias("x"))
    assert df.agg(M.exact_sum("x"), M.exact_mean("x")).first() == (2.4e17, 8e13)
    df = spark.range(3000).select((F.lit(-8e13) + F.col("id") / 4).alias("x"))
    assert df.agg(M.exact_sum("x")).first()[0] == -2.4e17 + 2999 * 3000 / 8
