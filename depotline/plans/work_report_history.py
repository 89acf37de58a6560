"""The history of work-hour reports: when each line was valid, and recent states of the replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.changes import apply_changes
from ..session import reliable_checkpoint
from ..sources.store import Warehouse
from ..sources.tables import Tables
from ..sources.versions import VersionedTable
from .replication import WORK_REPORT_COLUMNS, WORK_REPORT_KEYS, snap_numbers, snapshot, snapshot_changes


def validity_intervals(snaps: DataFrame, columns: tuple[str, ...] = WORK_REPORT_COLUMNS) -> DataFrame:
    """``columns``, ``copies``, ``from_snap`` and ``to_snap`` for each run of snapshots that hold a line equally often.

    A line is a distinct combination of ``columns``, NULL being equal to NULL. ``from_snap`` is the first
    snapshot of the run and ``to_snap`` the first one after it, NULL if the run is still on. So the rows
    of any snapshot ``s`` are those with ``from_snap <= s`` and ``to_snap`` NULL or later, ``copies`` times.
    """
    # One row per snapshot, numbered, with its successor: neighbours count as such though numbers are skipped.
    order = Window.orderBy("snap_no")
    numbered = snaps.select("snap_no").distinct().select(
        "snap_no", F.row_number().over(order).alias("place"), F.lead("snap_no").over(order).alias("next_snap")
    )
    counted = snaps.groupBy(*columns, "snap_no").agg(F.count(F.lit(1)).alias("copies")).join(numbered, "snap_no")
    # Within a run the place grows by one from row to row, so its distance from the row's number stays the same.
    alike = Window.partitionBy(*columns, "copies").orderBy("place")
    runs = counted.withColumn("run", F.col("place") - F.row_number().over(alike))
    return runs.groupBy(*columns, "copies", "run").agg(
        F.min("snap_no").alias("from_snap"), F.max_by("next_snap", "place").alias("to_snap")
    ).drop("run")


def rebuild_snapshot(history: DataFrame, snap_no: int) -> DataFrame:
    """The rows of one snapshot, repeated ones included, from :func:`validity_intervals`."""
    valid = (F.col("from_snap") <= snap_no) & (F.col("to_snap").isNull() | (F.col("to_snap") > snap_no))
    each = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")
    return history.where(valid).select("*", each).drop("_copy", "copies", "from_snap", "to_snap")


def work_report_versions(spark: SparkSession, base: str) -> DataFrame:
    """The stored history of all work-report lines with the snapshots each was valid in."""
    warehouse = Warehouse(spark)
    warehouse.replace(validity_intervals(Tables(spark, base).work_report_snaps), "dwd", "work_report_versions")
    return warehouse.read("dwd", "work_report_versions")


def store_versions(spark: SparkSession, snaps: DataFrame, name: str = "work_reports") -> VersionedTable:
    """Bring a replica from the first snapshot to each following one, changed reports only, and store every state."""
    table = VersionedTable(spark, name, "snap_no")
    previous, state = None, None
    for no in snap_numbers(snaps):
        rows = snapshot(snaps, no)
        if state is not None:
            changes = reliable_checkpoint(snapshot_changes(snaps, previous, no))
            rows = apply_changes(state, rows, changes, WORK_REPORT_KEYS)
        previous, state = no, table.write(rows, no)
    return table


def prune_replica_versions(spark: SparkSession, base: str, keep: int = 2) -> DataFrame:
    """The ``keep`` newest stored states of the work-report replica, described from what is left after dropping the rest."""
    table = store_versions(spark, Tables(spark, base).work_report_snaps)
    if not table.written:
        return spark.createDataFrame([], "snap_no int, n_rows long, n_reports long, total_hours decimal(20,2)")
    table.keep_newest(keep)
    return table.read().distinct().groupBy("snap_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_reports"),
        F.sum("hours").cast("decimal(20,2)").alias("total_hours"),
    )
