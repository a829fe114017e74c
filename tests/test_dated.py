"""Tables kept by date: what a change replaces, repeats and earlier versions."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from quarry.sources.dated import DatedTable

SCHEMA = StructType().add("id", "long").add("day", "date")
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def test_changes_replace_whole_days(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SCHEMA, "day")

    def rows():
        return sorted(map(tuple, DatedTable(spark, str(tmp_path), SCHEMA, "day").read().collect()), key=str)

    assert rows() == []
    table.replace(spark.createDataFrame([(1, FIRST), (2, SECOND), (3, None)], SCHEMA))
    assert rows() == [(1, FIRST), (2, SECOND), (3, None)]
    table.replace(spark.createDataFrame([(4, FIRST)], SCHEMA), [FIRST, None])
    assert rows() == [(2, SECOND), (4, FIRST)]
    with pytest.raises(ValueError, match="2024-01-02"):
        table.replace(spark.createDataFrame([(5, SECOND)], SCHEMA), [FIRST])
    assert rows() == [(2, SECOND), (4, FIRST)]
    for i in range(4):
        table.replace(spark.createDataFrame([(i, SECOND)], SCHEMA), [SECOND])
    assert rows() == [(3, SECOND), (4, FIRST)]
    table.replace(spark.createDataFrame([], SCHEMA))
    assert rows() == []


def test_a_repeated_version_starts_from_the_table_before_it(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SCHEMA, "day")
    table.replace(spark.createDataFrame([(1, FIRST)], SCHEMA), [], version=0)
    for _ in range(2):
        before = table.read(table.folders(1))
        table.replace(before.union(spark.createDataFrame([(2, FIRST)], SCHEMA)), [FIRST], version=1)
    assert sorted(r.id for r in table.read().collect()) == [1, 2]
