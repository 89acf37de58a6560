"""File sources: UTF-8 CSV with a header, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TARGETS_SCHEMA = "department string, team string, target bigint"


def csv_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header row; no schema inference, malformed rows fail the read."""
    return spark.read.option("header", True).option("encoding", "UTF-8").option("mode", "FAILFAST").schema(schema).csv(
        path
    )


def team_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly proposal targets per team, as kept by the improvement office in a CSV file."""
    return csv_scan(spark, path, TARGETS_SCHEMA)
