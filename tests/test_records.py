"""JSON records, made up for the tests, in all the ways that they can fail to fit."""

import pytest

from helpers import plan_text
from quarry.operators.records import typed_fields

RECORDS = {
    '{"k": 1, "on": true, "size": 2, "name": "x"}': (1, True, 2.0, "x", None),
    '{"k": -9223372036854775808, "on": false, "size": 2.5e3, "name": ""}': (-(2**63), False, 2500.0, "", None),
    '{"k": "1", "on": 1, "size": "2", "name": 5}': (None, None, None, None, "k,on,size,name"),
    '{"k": 1.5, "on": true, "size": 0.1, "name": null}': (None, True, 0.1, None, "k,name"),
    '{"k": 9223372036854775808, "on": true, "size": 1, "name": "x"}': (None, True, 1.0, "x", "k"),
    '{"deep": {"k": 1}}': (None, None, None, None, "k,on,size,name"),
    "[1]": (None, None, None, None, "k,on,size,name"),
    "null": (None, None, None, None, "k,on,size,name"),
    '{"k": 1, "k": 2}': (None, None, None, None, "unreadable"),
    '{"k": 1': (None, None, None, None, "unreadable"),
    "": (None, None, None, None, "unreadable"),
    None: (None, None, None, None, "missing"),
}
FIELDS = {"k": "bigint", "on": "boolean", "size": "double", "name": "string"}


def test_every_record_is_typed_or_reported(spark):
    rows = [(i, text, "clash") for i, text in enumerate([*RECORDS, *RECORDS])]
    found = typed_fields(spark.createDataFrame(rows, "id int, props string, fault string"), "props", FIELDS)
    assert found.columns == ["id", *FIELDS, "fault"]
    assert [tuple(r)[1:] for r in sorted(found.collect(), key=lambda r: r.id)] == [*RECORDS.values()] * 2
    assert typed_fields(spark.createDataFrame([], "props string"), "props", FIELDS).count() == 0


def test_records_are_parsed_once(spark, sf001):
    found = typed_fields(spark.read.parquet(f"{sf001}/events.parquet"), "props", FIELDS)
    assert plan_text(found, "simple").count("parseJson") == 1


def test_unknown_types_are_refused(spark):
    with pytest.raises(ValueError, match="decimal"):
        typed_fields(spark.createDataFrame([], "props string"), "props", {"k": "decimal"})
