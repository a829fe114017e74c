from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarry.llm import sharding as S


def test_shares_follow_weights_and_growth_moves_keys_only_into_the_new_shard(spark):
    tree = [S.Shard("a", "x", 0, 3.0), S.Shard("a", "x", 1), S.Shard("a", "y", 2, 2.0), S.Shard("b", "x", 3, 2.0)]
    keys = spark.range(40_000)
    rows = keys.select(S.shard_of(F.col("id"), tree).alias("a"), S.shard_of(F.col("id"), S.with_new_region(tree)).alias("b")).collect()
    shares = Counter(r.a for r in rows)
    for shard in tree:
        assert abs(shares[shard.number] / 40_000 - shard.weight / 8) < 0.01
    moved = [r.b for r in rows if r.a != r.b]
    assert set(moved) == {4} and abs(len(moved) / 40_000 - 1 / 9) < 0.01


def test_a_heavier_shard_moves_keys_only_into_its_subtree(spark):
    tree = S.even_tree(2, 2, 2)
    heavier = [s._replace(weight=3.0) if s.number == 0 else s for s in tree]
    rows = spark.range(20_000).select(S.shard_of(F.col("id"), tree).alias("a"), S.shard_of(F.col("id"), heavier).alias("b")).collect()
    assert {r.b for r in rows if r.a != r.b and r.a > 3} <= {0, 1, 2, 3}
    assert all(r.b < 2 for r in rows if r.a != r.b and r.a in (2, 3))
    assert all(r.b == 0 for r in rows if r.a == 1 and r.a != r.b)


def test_columns_with_clashing_names_are_replaced(spark):
    rows = spark.range(50).select(F.col("id").alias("shard"), F.lit("x").alias("slot"), F.lit("y").alias("_other"))
    tree = S.even_tree(1, 1, 3)
    placed = S.place(rows, "shard", tree, tree)
    assert placed.columns == ["_other", "shard", "slot", "grown_shard"]
    expected = Counter(r[0] for r in spark.range(50).select(S.shard_of(F.col("id"), tree)).collect())
    assert Counter(r.shard for r in placed.collect()) == expected


def test_slots_have_no_gaps(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 700).alias("doc_id"), F.lit(1).alias("slots"))
    tree = S.even_tree(2, 2, 4)
    placed = S.place(rows.repartition(7), "doc_id", tree, S.with_new_region(tree))
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 5000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert S.place(rows.limit(0), "doc_id", tree, tree).count() == 0
