"""Readers and writers: round trips through CSV and partitioned Parquet."""

import os

from helpers import plan_text, spark_rows
from quarry.plans import census
from quarry.plans import summaries as S
from quarry.sources import files as IO
from quarry.sources.lookups import inline_lookup, sql_over_views
from quarry.sources.schemas import ZONE_SCHEMA


def test_zone_csv_round_trip_keeps_spaces_nulls_and_non_ascii(spark, tmp_path):
    # Made-up zone names with padding, a null and non-ASCII letters.
    zones = spark.createDataFrame(
        [(1, "North", "  Padded Zone ", "Boro Zone"), (2, None, "Åsgård", None), (3, "South", None, "N/A")],
        ZONE_SCHEMA,
    )
    path = str(tmp_path / "zones")
    IO.write_single_csv(zones, path, header=True, quote_all=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = IO.read_csv_declared(spark, path, ZONE_SCHEMA)
    assert spark_rows(back) == spark_rows(zones)


def test_declared_csv_schema_binds_by_position_and_nulls_bad_cells(spark, tmp_path):
    path = tmp_path / "z.csv"
    path.write_text("id_in_header,b,z,s\nnot-a-number,B,Z,S\n7,B2,Z2,S2\n")
    rows = IO.read_csv_declared(spark, str(path), ZONE_SCHEMA).collect()
    assert [(r.LocationID, r.Borough) for r in rows] == [(None, "B"), (7, "B2")]


def test_census_text_inference(spark, sf001, tmp_path):
    records = census.load_census(spark, sf001)
    path = str(tmp_path / "census")
    IO.write_csv(records.repartition(3), path, header=False)
    back = census.census_csv_read(spark, path)
    assert back.schema.simpleString() == records.schema.simpleString()
    assert spark_rows(back) == spark_rows(records)


def test_inline_lookup_and_views(spark):
    lookup = inline_lookup(spark, 100)
    assert lookup.count() == 100 and lookup.where("id = 42").first().category == "category_42"
    got = sql_over_views(spark, "SELECT count(*) AS n FROM l WHERE id < 10", l=lookup).first().n
    assert got == 10


def test_flagship_writes_both_outputs_and_reads_one_borough(spark, sf001, tmp_path):
    zones_csv = str(tmp_path / "zones")
    IO.write_single_csv(IO.read_table(spark, sf001, "taxi_zones"), zones_csv, quote_all=True)
    out_pq, out_csv = str(tmp_path / "pq"), str(tmp_path / "csv")
    summary = S.run_borough_trip_summary(spark, IO.table_path(sf001, "taxi_trips"), zones_csv, out_pq, out_csv)
    rows = summary.collect()
    keys = [(r.pickup_borough, -r.total_revenue) for r in rows]
    assert keys == sorted(keys)
    assert any(d.startswith("pickup_borough=") for d in os.listdir(out_pq))
    from_csv = IO.read_csv_declared(spark, out_csv, S.SUMMARY_SCHEMA)
    assert spark_rows(from_csv) == spark_rows(summary)

    one = S.read_borough_summary(spark, out_pq, "Unknown")
    assert one.columns == summary.columns
    assert spark_rows(one) == spark_rows(summary.where("pickup_borough = 'Unknown'"))
    assert "PartitionFilters: [isnotnull(pickup_borough" in plan_text(one)
    assert S.read_borough_summary(spark, out_pq, "Atlantis").count() == 0


def test_lenient_summary_job_releases_its_cache(spark, sf001, tmp_path):
    zones_csv = str(tmp_path / "zones")
    IO.write_single_csv(IO.read_table(spark, sf001, "taxi_zones"), zones_csv, quote_all=True)
    seen = []
    got = S.run_lenient_borough_summary(
        spark, IO.table_path(sf001, "taxi_trips"), zones_csv, str(tmp_path / "out"),
        on_ready=lambda df: seen.append(df.is_cached),
    )
    assert seen == [True]
    revenue = [r.total_revenue for r in got.collect()]
    assert revenue == sorted(revenue, reverse=True)
