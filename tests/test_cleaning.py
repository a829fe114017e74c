"""Validity rules, defaults, trimming and data-quality profiles."""

from pyspark.sql import functions as F

from quarry.operators import cleaning as C


def _trips(spark, rows):
    return spark.createDataFrame(
        rows, "trip_id long, fare_amount double, trip_distance double, total_amount double, passenger_count double"
    )


def test_strict_and_lenient_validity(spark):
    df = _trips(spark, [
        (1, 10.0, 2.0, 12.0, 1.0),
        (2, 10.0, 2.0, 12.0, None),          # no passenger data: lenient only
        (3, 10.0, 2.0, -1.0, 1.0),           # negative total: lenient only
        (4, 0.0, 2.0, 12.0, 1.0),            # zero fare: neither
        (5, float("nan"), 2.0, 12.0, 1.0),   # NaN compares above every number: both
        (6, 10.0, None, 12.0, 1.0),          # null distance: neither
    ])
    assert sorted(r.trip_id for r in C.filter_valid_strict(df).collect()) == [1, 5]
    assert sorted(r.trip_id for r in C.filter_valid_lenient(df).collect()) == [1, 2, 3, 5]


def test_profiles_on_an_empty_table(spark):
    empty = _trips(spark, [])
    assert C.null_profile(empty).first().asDict() == {c: 0 for c in empty.columns}
    audit = C.filter_audit(empty, C.strict_validity()).first()
    assert (audit.original_rows, audit.valid_rows, audit.removed_rows, audit.removed_pct) == (0, 0, 0, None)
    assert C.row_count(empty).first().num_rows == 0


def test_null_profile_counts_null_not_nan(spark):
    df = _trips(spark, [(1, None, float("nan"), 1.0, None), (1, None, 1.0, 1.0, 2.0)])
    got = C.null_profile(df).first()
    assert (got.trip_id, got.fare_amount, got.trip_distance, got.passenger_count) == (0, 2, 0, 1)


def test_filter_audit_percentage(spark):
    df = _trips(spark, [(i, 1.0 if i % 3 else -1.0, 1.0, 1.0, 1.0) for i in range(7)])
    got = C.filter_audit(df, C.strict_validity()).first()
    assert (got.original_rows, got.valid_rows, got.removed_rows, got.removed_pct) == (7, 4, 3, 42.9)


def test_trim_strings_removes_spaces_only(spark):
    # Made-up census-style values with padding and a tab.
    df = spark.createDataFrame([(1, "  Private ", "\tState-gov ")], "id int, a string, b string")
    got = C.trim_strings(df).first()
    assert (got.id, got.a, got.b) == (1, "Private", "\tState-gov")


def test_fill_defaults_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(None, None), ("X", float("nan")), ("Y", 2.0)], "b string, t double")
    got = C.fill_defaults(df, {"b": "Unknown", "t": 0.0}).collect()
    assert [(r.b, r.t) for r in got] == [("Unknown", 0.0), ("X", 0.0), ("Y", 2.0)]


def test_exclude_values_drops_nulls_too(spark):
    df = spark.createDataFrame([("A",), ("EWR",), (None,), ("B",)], "b string")
    assert sorted(r.b for r in C.exclude_values(df, "b", ["EWR"]).collect()) == ["A", "B"]


def test_rename_for_role(spark):
    dim = spark.createDataFrame([(1, " Zone ", "B", "s")], "LocationID int, Zone string, Borough string, sz string")
    got = C.rename_for_role(dim, {"LocationID": "PULocationID", "Borough": "pickup_borough"})
    assert got.columns == ["PULocationID", "pickup_borough"]
    assert got.first().pickup_borough == "B"
    assert C.project(dim, F.col("Zone").alias("z")).first().z == " Zone "
