"""Keep a replica current as whole source snapshots arrive.

Snapshot files land in a folder, in order of ``snap_no``; a snapshot may span several of them. Every
micro-batch is staged first. A snapshot is applied, by ``sync_replica``, once a later one has begun or
a run over all available files has ended, so none is applied half-arrived. The audit row of each sync
records its number and row count: a restart resumes there, repeats nothing, and applies a snapshot
again only if more of its rows have come since.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import DEFAULT_THRESHOLD
from ..plans.replication import AUDIT_SCHEMA, WORK_REPORT_COLUMNS, WORK_REPORT_KEYS, sync_replica
from ..session import stream_checkpoint
from ..sources.store import Warehouse
from ..sources.tables import SCHEMAS, table_files


def source_tag(path: str) -> str:
    """A short stable tag of a source folder, so each source keeps its own replica and state."""
    return hashlib.sha1(path.encode()).hexdigest()[:10]


def last_applied(warehouse: Warehouse, name: str) -> tuple[int, str] | None:
    """The largest snapshot number applied to replica ``name`` and how it was described then."""
    if not warehouse.has_rows_table(*Warehouse.AUDIT_TABLE):
        return None
    audit = warehouse.read_appended(*Warehouse.AUDIT_TABLE, AUDIT_SCHEMA).where(F.col("dataset") == name)
    return audit.orderBy(F.desc("step"), F.desc("synced_at")).select("step", "source_label").first()


def stage_rows(warehouse: Warehouse, name: str, batch: DataFrame, epoch: int) -> None:
    """Keep a micro-batch until its snapshots are whole; a repeated batch replaces its first copy."""
    last = batch.agg(F.max("snap_no")).first()[0]
    if last is not None:
        warehouse.replace(batch, f"stage/{name}", f"{last:010d}-{epoch:010d}", partition_by=["snap_no"])


def apply_staged(warehouse: Warehouse, name: str, last_too: bool, propagate_deletes: bool, threshold: int | None) -> None:
    """Sync the staged snapshots, in order, from the last one applied on.

    The largest number may still be arriving, so it waits unless ``last_too``. A snapshot that got more
    rows since it was applied is applied again.
    """
    done = last_applied(warehouse, name)
    staged = [b for b in warehouse.tables(f"stage/{name}") if done is None or int(b.split("-")[0]) >= done[0]]
    if not staged:
        return
    rows = reduce(DataFrame.unionByName, (warehouse.read(f"stage/{name}", b) for b in staged))
    counts = sorted((r["snap_no"], r["count"]) for r in rows.groupBy("snap_no").count().collect())
    for number, count in counts if last_too else counts[:-1]:
        label = f"snap {number}: {count} rows"
        if done is None or number > done[0] or (number == done[0] and label != done[1]):
            snap = rows.where(F.col("snap_no") == number).select(*WORK_REPORT_COLUMNS)
            # the first snapshot finds no replica and loads fully; its audit row records it too
            sync_replica(
                warehouse, name, snap, WORK_REPORT_KEYS, threshold=threshold, propagate_deletes=propagate_deletes,
                step=number, source_label=label, count_repeats=True,
            )


def run_snapshot_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    propagate_deletes: bool = True,
    threshold: int | None = DEFAULT_THRESHOLD,
    file_glob: str = "*.parquet",
    warehouse: Warehouse | None = None,
    available_now: bool = True,
    interval: str = "5 minutes",
):
    """Start (and with ``available_now`` run to completion) the snapshot stream of ``source_dir``."""
    warehouse = warehouse or Warehouse(spark)
    stream = (
        spark.readStream.schema(SCHEMAS["work_report_snaps"])
        .option("pathGlobFilter", file_glob)
        .parquet(source_dir)
    )

    def take(batch: DataFrame, epoch: int) -> None:
        stage_rows(warehouse, name, batch, epoch)
        apply_staged(warehouse, name, False, propagate_deletes, threshold)

    writer = (
        stream.writeStream.foreachBatch(take)
        .option("checkpointLocation", stream_checkpoint(spark, warehouse.root, name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        apply_staged(warehouse, name, True, propagate_deletes, threshold)
    return query


def stream_replica_sync(spark: SparkSession, base: str) -> DataFrame:
    """Stream the work-report snapshots of ``base`` into a replica that propagates deletes."""
    name = f"work_reports_stream_{source_tag(base)}"
    folder, pattern = table_files(spark, base, "work_report_snaps")
    run_snapshot_stream(spark, folder, name, True, file_glob=pattern)
    return Warehouse(spark).read("ods", name).select(*WORK_REPORT_COLUMNS)


def stream_retaining_sync(spark: SparkSession, base: str) -> DataFrame:
    """Stream the work-report snapshots of ``base`` into a history replica that keeps left reports."""
    name = f"work_reports_stream_history_{source_tag(base)}"
    folder, pattern = table_files(spark, base, "work_report_snaps")
    run_snapshot_stream(spark, folder, name, False, file_glob=pattern)
    return Warehouse(spark).read("ods", name).select(*WORK_REPORT_COLUMNS)
