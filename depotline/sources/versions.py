"""Tables that keep each state as a partition, so that old ones can be read or dropped on their own."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import warehouse_root


class VersionedTable:
    """A Parquet table partitioned by its version number, in a folder of its own.

    Versions never change once written, so a version can be derived from an earlier one and readers of
    others aren't disturbed. Only versions that this object has written can be dropped.
    """

    def __init__(self, spark: SparkSession, name: str, column: str):
        self.spark, self.column = spark, column
        self.path = f"{warehouse_root(spark)}/versions/{name}/{uuid.uuid4().hex}"
        self.written: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self.column}={version}"

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Store ``df`` as a new version and return it as stored."""
        df.write.parquet(self._folder(version))
        self.written.append(version)
        return self.spark.read.schema(df.schema).parquet(self._folder(version))

    def read(self) -> DataFrame:
        """The rows of all versions that are still stored, with their version's number."""
        return self.spark.read.parquet(self.path)

    def keep_newest(self, n: int) -> list[int]:
        """Drop all versions but the ``n`` with the largest numbers; returns the dropped ones."""
        if n < 1:
            raise ValueError("at least one version must stay")
        dropped = sorted(self.written)[:-n]
        context = self.spark.sparkContext
        for version in dropped:
            folder = context._jvm.org.apache.hadoop.fs.Path(self._folder(version))
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
            self.written.remove(version)
        return dropped
