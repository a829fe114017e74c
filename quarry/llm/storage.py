"""Intermediate tables that one run writes to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.layout import checkpoint_folder
from quarry.sources.files import remove_folder

#: Folders that runs of this process have written.
_FOLDERS: list[str] = []


class RunTables:
    """Parquet tables of one run, in a new folder under the checkpoint folder.

    A written table cuts the lineage: readers and tasks repeated after a lost
    executor start from its files. `drop` removes a table that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"
        self.names: set[str] = set()
        _FOLDERS.append(self.folder)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.names.add(name)
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        if name in self.names:
            self.names.remove(name)
            remove_folder(self.spark, f"{self.folder}/{name}")

    def keep_only(self, *names: str) -> None:
        """Remove all tables but those that the result is read from."""
        for name in self.names.difference(names):
            self.drop(name)


def remove_run_tables(spark: SparkSession) -> None:
    """Remove what is left of all runs of this process; their results cannot be read afterwards."""
    while _FOLDERS:
        remove_folder(spark, _FOLDERS.pop())
