"""Tables kept by date, of which a change rewrites only the dates concerned, all at once.

Every change writes the new rows of its dates into a folder of its own. A list of the
folders that now make up the table is published last, so readers see either all of a
change or nothing, and one that fails midway leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.files import remove_folder
from quarry.streaming.published import Publisher, read_newest

_FOLDERS = StructType().add("day", "date").add("version", "long").add("until", "date")


class DatedTable:
    """A table under `path`, kept by its date column `by`; rows without a date are kept together.

    `until`, if given, is a column with a later date up to which a row matters, such as the end
    of a visit. `read` can then find the rows that matter on a day without reading all before it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, by: str, until: str | None = None) -> None:
        self.spark, self.path, self.schema, self.by, self.until = spark, path, schema, by, until or by
        self._lists = Publisher(f"{path}/versions")
        self._written: set[int] = set()
        self._replaced: list[list[Row]] = []

    def folders(self, before: int | None = None) -> list[Row]:
        """(day, version, until) of the folders that hold the table, or held it before a version."""
        return read_newest(self.spark, self._lists.path, _FOLDERS, before).collect()

    def read(self, folders: Collection[Row] | None = None) -> DataFrame:
        """All rows, or those in some of the `folders`."""
        paths = [self._path(folder) for folder in (self.folders() if folders is None else folders)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*paths)
        return rows.select(*self.schema.names)

    def replace(self, rows: DataFrame, days: Collection[date | None] | None = None, version: int | None = None) -> None:
        """Put `rows` in place of all rows of `days`, or of the whole table.

        `rows` may hold further days only if the table has none of their rows. A change that
        is repeated with the same `version` starts from the table before it, so it counts once.
        """
        before = self.folders(version)
        if version is None:
            version = max((folder.version for folder in before), default=-1) + 1
        gone = [folder for folder in before if days is None or folder.day in days]
        kept = [folder for folder in before if folder not in gone]
        target = f"{self.path}/rows/version={version}"
        # Rebalancing gives each day few files and splits a day that is too large for one task.
        rows.select(*self.schema.names).hint("rebalance", self.by).write.mode("overwrite").partitionBy(self.by).parquet(target)
        written = self.spark.read.schema(self.schema).parquet(target).groupBy(F.col(self.by).alias("day"))
        written = written.agg(F.max(F.to_date(self.until)).alias("until")).select("day", F.lit(version).cast("long").alias("version"), "until")
        new = written.collect()
        clash = {folder.day for folder in kept} & {folder.day for folder in new}
        if clash:
            raise ValueError(f"the new rows hold days that were not to be replaced: {sorted(map(str, clash))[:5]}")
        self._lists.publish(self.spark.createDataFrame([*kept, *new], _FOLDERS), version)
        self._written.add(version)
        self._forget(gone)

    def _path(self, folder: Row) -> str:
        day = "__HIVE_DEFAULT_PARTITION__" if folder.day is None else folder.day
        return f"{self.path}/rows/version={folder.version}/{self.by}={day}"

    def _forget(self, gone: list[Row]) -> None:
        """Remove what this object wrote and the change before the last replaced, as no reader should use it any more."""
        self._replaced.append(gone)
        if len(self._replaced) > 2:
            for folder in self._replaced.pop(0):
                if folder.version in self._written:
                    remove_folder(self.spark, self._path(folder))
