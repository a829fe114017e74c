"""Order reports: DuckDB comparisons, segments against plain k-means, and merged corrections."""

from datetime import date, datetime

import numpy as np
import pytest

from helpers import duck, duck_rows, spark_rows, sql_pairs
from quarry.operators import orders
from quarry.plans import orders as jobs

SCHEMA = "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name, job, sql", sql_pairs(jobs))
def test_jobs_match_duckdb(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert spark_rows(job(spark, data_dir)) == duck_rows(duck(data_dir), sql)


def spread(points, segments):
    return sum(((points[segments == s] - points[segments == s].mean(axis=0)) ** 2).sum() for s in np.unique(segments))


def plain_kmeans(points, k, seed):
    draw = np.random.default_rng(seed)
    centres = points[draw.choice(len(points), k, replace=False)]
    for _ in range(100):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
    return spread(points, nearest)


def test_segments_are_tight_and_do_not_depend_on_the_layout(spark, sf001):
    table = spark.read.parquet(f"{sf001}/orders.parquet")
    found = orders.customer_segments(table).toPandas().sort_values("o_custkey")
    again = orders.customer_segments(table.repartition(7, "o_totalprice")).toPandas().sort_values("o_custkey")
    assert (found.values == again.values).all()
    measures = found[list(orders.MEASURES)].to_numpy(float)
    points = (measures - measures.mean(axis=0)) / measures.std(axis=0, ddof=1)
    assert spread(points, found.segment.to_numpy()) <= 1.05 * min(plain_kmeans(points, 4, seed) for seed in range(25))
    means = found.groupby("segment").total_spend.mean()
    assert list(means.index) == [1, 2, 3, 4] and means.is_monotonic_decreasing


def test_few_customers_still_get_segments(spark):
    rows = [(1, 1, "O", 5.0, datetime(2024, 1, 1)), (2, 1, "O", None, datetime(2024, 1, 2)), (3, None, "O", 1.0, datetime(2024, 1, 3))]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in orders.customer_segments(frame).collect()] == [(1, 1, 5.0, 0, 1)]
    assert orders.customer_segments(frame.limit(0)).collect() == []


# Orders below are made up for the tests.
STORED = [(1, 10, "O", 5.0, datetime(2024, 1, 5)), (2, 10, "O", 6.0, datetime(2024, 2, 5)), (3, 11, "F", 7.0, None), (4, 11, "F", 8.0, datetime(2024, 3, 5))]
BATCH = [(2, 10, "F", 6.5, datetime(2024, 1, 31)), (4, 11, "F", 8.0, datetime(2024, 3, 5)), (5, 12, "O", 9.0, datetime(2024, 4, 1))]


def test_corrections_rewrite_only_the_months_concerned(spark, tmp_path):
    stored, batch = spark.createDataFrame(STORED, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
    orders.store_orders(stored, str(tmp_path))
    assert set(orders.merge_orders(batch, str(tmp_path))) == {date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1)}
    expected = sorted([STORED[0], BATCH[0], STORED[2], STORED[3], BATCH[2]])
    assert sorted(map(tuple, orders.read_orders(batch, str(tmp_path)).collect())) == expected
    assert orders.merge_orders(batch, str(tmp_path)) == []
    assert sorted(map(tuple, orders.read_orders(batch, str(tmp_path)).collect())) == expected


def test_a_failed_merge_leaves_the_stored_orders(spark, tmp_path, monkeypatch):
    stored, batch = spark.createDataFrame(STORED, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
    orders.store_orders(stored, str(tmp_path))
    # The merge ends after the new months are written and before they are published.
    monkeypatch.setattr("quarry.streaming.published.Publisher.publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        orders.merge_orders(batch, str(tmp_path))
    monkeypatch.undo()
    assert sorted(map(tuple, orders.read_orders(batch, str(tmp_path)).collect())) == sorted(STORED)
    assert len(orders.merge_orders(batch, str(tmp_path))) == 3
