"""Complete results of a stream, one folder per micro-batch.

A result is written into a folder of its own, which readers use only when Spark has
marked it as whole. They take the newest, so a batch that fails midway leaves the
result before it in place, and a batch that is repeated replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.files import remove_folder


class Publisher:
    """Writes the results of one run of a stream, and removes those that newer ones of the run replace."""

    def __init__(self, path: str, one_file: bool = True) -> None:
        """Results that keep growing should not go into `one_file`, which a single task writes."""
        self.path, self.one_file = path, one_file
        self.written: list[int] = []

    def publish(self, result: DataFrame, batch_id: int) -> None:
        # A small result may be made from much: shuffle only its rows into one task.
        files = result.repartition(1) if self.one_file else result
        marked = files.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        marked.parquet(f"{self.path}/batch={batch_id}")
        self.written = [*(b for b in self.written if b != batch_id), batch_id]
        while len(self.written) > 2:
            remove_folder(result.sparkSession, f"{self.path}/batch={self.written.pop(0)}")


def read_newest(spark: SparkSession, path: str, schema: StructType | None = None, before: int | None = None) -> DataFrame:
    """The newest result under `path`, or the newest of a batch before `before`."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    whole = [int(mark.getPath().getParent().getName().removeprefix("batch=")) for mark in found]
    whole = [batch for batch in whole if before is None or batch < before]
    if not whole and schema:
        return spark.createDataFrame([], schema)
    if not whole:
        raise FileNotFoundError(f"there is no whole result under {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/batch={max(whole)}")
