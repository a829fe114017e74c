"""Reports on orders and customers, and corrections merged into a stored order table."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.instants import day_number, microseconds
from quarry.operators.joins import broadcast_if_small
from quarry.operators.layout import cached, materialize
from quarry.operators.models import training_layout
from quarry.sources.dated import DatedTable


def cents(amount: str) -> Column:
    """An amount in whole cents, exact for sums of any length; NaN and infinities become null."""
    return F.expr(f"try_cast(rint(`{amount}` * 100) as decimal(20, 0))")


def revenue_subtotals(orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders, customers and revenue by region, nation and segment, with subtotals and a total.

    `level` tells the rows of a level from those with a missing region, nation or segment. Orders
    are summed up per customer before any join, so customers are counted by their rows.
    """
    spent = orders.groupBy("o_custkey").agg(F.count("*").alias("n"), F.sum(cents("o_totalprice")).alias("cents"))
    places = customers.join(broadcast_if_small(nations), F.col("c_nationkey") == F.col("n_nationkey"), "left").join(
        broadcast_if_small(regions), F.col("n_regionkey") == F.col("r_regionkey"), "left"
    )
    rows = spent.join(places, F.col("o_custkey") == F.col("c_custkey"), "left").select(
        "o_custkey", "n", "cents", F.col("r_name").alias("region"), F.col("n_name").alias("nation"), F.col("c_mktsegment").alias("segment")
    )
    levels = F.element_at(F.create_map(*map(F.lit, (0, "segment", 1, "nation", 3, "region", 7, "total"))), F.grouping_id().cast("int"))
    return rows.rollup("region", "nation", "segment").agg(
        levels.alias("level"),
        F.sum("n").alias("num_orders"),
        F.count("o_custkey").alias("num_customers"),
        (F.coalesce(F.sum("cents"), F.lit(0)).cast("double") / 100).alias("revenue"),
    ).select("level", "region", "nation", "segment", "num_orders", "num_customers", "revenue")


def rolling_spend(orders: DataFrame, days: int = 90) -> DataFrame:
    """At each order, the orders and spending of its customer in the `days` before it, itself included.

    Customers are split into stretches of `days`; an order is also shown to the stretch after
    its own. What lies within the range is the difference of two running totals, so the
    work does not grow with the number of orders in it.
    """
    stretch = F.floor(day_number("o_orderdate") / days)
    rows = orders.where("o_custkey is not null and o_orderdate is not null").select(
        "o_orderkey", "o_custkey", "o_orderdate", F.coalesce(cents("o_totalprice"), F.lit(0)).alias("cents"),
        microseconds("o_orderdate").alias("at"), stretch.alias("own"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"),
    )
    in_order = Window.partitionBy("o_custkey", "stretch").orderBy("at")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, 0)
    too_old = in_order.rangeBetween(Window.unboundedPreceding, -days * 86_400_000_000 - 1)
    spent = F.sum("cents").over(so_far) - F.coalesce(F.sum("cents").over(too_old), F.lit(0))
    return rows.select(
        "o_orderkey", "o_custkey", "o_orderdate", "own", "stretch",
        (F.count("*").over(so_far) - F.count("*").over(too_old)).alias(f"orders_{days}d"),
        (spent.cast("double") / 100).alias(f"spend_{days}d"),
    ).where("own = stretch").drop("own", "stretch")


MEASURES = ("num_orders", "total_spend", "days_since_last")


def customer_segments(orders: DataFrame, k: int = 4, attempts: int = 3) -> DataFrame:
    """Each customer's number of orders, spending and days since the last order, and one of `k`
    segments of customers who are alike in these, numbered by falling mean spending.

    The best of several k-means runs is taken. Customers are laid out by their values, so
    the same orders give the same segments.
    """
    usable = orders.where("o_custkey is not null and o_totalprice is not null and o_orderdate is not null")
    latest = usable.agg(F.to_date(F.max("o_orderdate"))).first()[0]
    customers = usable.groupBy("o_custkey").agg(
        F.count("*").alias("num_orders"),
        (F.coalesce(F.sum(cents("o_totalprice")), F.lit(0)).cast("double") / 100).alias("total_spend"),
        F.date_diff(F.lit(latest).cast("date"), F.to_date(F.max("o_orderdate"))).alias("days_since_last"),
    )
    customers = materialize(training_layout(customers))
    kinds = customers.select(*MEASURES).distinct().limit(k + 1).collect()
    if len(kinds) <= k:
        # No more different customers than segments: each kind is one.
        ordered = sorted(kinds, key=lambda kind: (-kind.total_spend, *kind))
        schema = customers.select(*MEASURES).schema.add("segment", "integer")
        segments = customers.sparkSession.createDataFrame([(*kind, i) for i, kind in enumerate(ordered, 1)], schema)
        return customers.join(F.broadcast(segments), list(MEASURES)).select("o_custkey", *MEASURES, "segment")
    spread = customers.agg(*[f(m) for m in MEASURES for f in (F.avg, F.stddev_samp)]).first()
    scaled = [
        (F.col(m) - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
        for m, mean, deviation in zip(MEASURES, spread[::2], spread[1::2])
    ]
    with cached(customers.withColumn("features", array_to_vector(F.array(*scaled)))) as rows:
        models = [KMeans(k=k, seed=seed, maxIter=40).fit(rows) for seed in range(attempts)]
        model = min(models, key=lambda m: m.summary.trainingCost)
        found = model.transform(rows)
        means = found.groupBy("prediction").agg(F.avg("total_spend").alias("mean")).orderBy(F.desc("mean"), "prediction").collect()
    numbers = F.create_map(*[F.lit(x) for i, row in enumerate(means, 1) for x in (row.prediction, i)])
    found = model.transform(customers.withColumn("features", array_to_vector(F.array(*scaled))))
    return found.select("o_custkey", *MEASURES, numbers[F.col("prediction")].alias("segment"))


def order_table(orders: DataFrame, path: str) -> DatedTable:
    """The order table stored under `path`, kept by the month of the order date."""
    return DatedTable(orders.sparkSession, path, _by_month(orders).schema, "order_month")


def _by_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_month", F.trunc("o_orderdate", "month"))


def store_orders(orders: DataFrame, path: str) -> None:
    """Store an order table, in place of an earlier one; of orders with one key, the latest stays."""
    order_table(orders, path).replace(_one_per_key(_by_month(orders)))


def merge_orders(batch: DataFrame, path: str) -> list[date | None]:
    """Put corrected and new orders into the stored table and return the months that it rewrote.

    An order replaces the stored one with its key, in whatever month that lies. Orders that are
    stored just so already are left out first, so a batch that is merged again rewrites nothing.
    """
    table = order_table(batch, path)
    folders = table.folders()
    stored, new = table.read(folders), _one_per_key(_by_month(batch))
    same = [F.col(f"n.{name}").eqNullSafe(F.col(f"s.{name}")) for name in new.columns if name != "o_orderkey"]
    changed = materialize(new.alias("n").join(stored.alias("s"), [F.col("n.o_orderkey") == F.col("s.o_orderkey"), *same], "left_anti"))
    keys = broadcast_if_small(changed.select("o_orderkey"))
    lost = stored.join(keys, "o_orderkey", "left_semi").select("order_month")
    months = [row.order_month for row in lost.union(changed.select("order_month")).distinct().collect()]
    if months:
        kept = table.read([folder for folder in folders if folder.day in months]).join(keys, "o_orderkey", "left_anti")
        table.replace(kept.unionByName(changed), months)
    return months


def read_orders(batch: DataFrame, path: str) -> DataFrame:
    """The stored orders, with the columns of `batch`."""
    return order_table(batch, path).read().select(*batch.columns)


def _one_per_key(orders: DataFrame) -> DataFrame:
    rest = [name for name in orders.columns if name != "o_orderkey"]
    latest = F.max(F.struct("o_orderdate", *[name for name in rest if name != "o_orderdate"])).alias("latest")
    return orders.groupBy("o_orderkey").agg(latest).select("o_orderkey", *[F.col(f"latest.{name}").alias(name) for name in rest]).select(*orders.columns)
