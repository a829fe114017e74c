"""Jobs over `orders` and its lookups: each reads the tables from a folder of tables.

The `*_SQL` constants restate the results in DuckDB SQL over the same tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import orders
from quarry.plans.duckdb_sql import cents, sum2
from quarry.sources.files import read_table


def region_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and revenue by region, nation and segment, with subtotals and a total."""
    return orders.revenue_subtotals(*(read_table(spark, data_dir, name) for name in ("orders", "customer", "nation", "region")))


REGION_REVENUE_SUBTOTALS_SQL = f"""
SELECT CASE grouping(r_name, n_name, c_mktsegment) WHEN 0 THEN 'segment' WHEN 1 THEN 'nation' WHEN 3 THEN 'region' ELSE 'total' END
         AS level, r_name AS region, n_name AS nation, c_mktsegment AS segment,
       count(*) AS num_orders, count(DISTINCT o_custkey) AS num_customers, coalesce({sum2('o_totalprice')}, 0) AS revenue
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY ROLLUP (r_name, n_name, c_mktsegment)
"""


def customer_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer had spent in the 90 days up to each order."""
    return orders.rolling_spend(read_table(spark, data_dir, "orders"), days=90)


CUSTOMER_ROLLING_SPEND_SQL = f"""
SELECT o_orderkey, o_custkey, o_orderdate, count(*) OVER recent AS orders_90d,
       coalesce(CAST(sum({cents('o_totalprice')}) OVER recent AS DOUBLE) / 100, 0) AS spend_90d
FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
WINDOW recent AS (PARTITION BY o_custkey ORDER BY o_orderdate RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW)
"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in four groups that buy alike, by how often, how much and how recently they ordered."""
    return orders.customer_segments(read_table(spark, data_dir, "orders"), k=4)
