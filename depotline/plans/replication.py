"""Replica maintenance: compare snapshots, refresh fully or incrementally, audit every run.

``sync_replica`` is the one incremental-extract routine every replicated table goes through:

1. compare the incoming extract with the stored replica (``change_set``) and materialise the
   change set once in the checkpoint directory, so the counts and the write see the same keys;
2. decide between a full and an incremental refresh (missing target, drifted columns, or more
   new plus changed keys than the threshold mean full);
3. write the new replica version and append an audit row, which is also the dataset's freshness
   stamp.

Both refresh modes give the same rows. Work-hour reports have one row per worker line, so an id
names a group of rows that is always replaced whole and never de-duplicated.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import normalize_code
from ..functions.time import DEFAULT_AS_OF, add_months, ts_lit
from ..operators.changes import (
    DEFAULT_THRESHOLD,
    apply_changes,
    change_set,
    change_set_of_sides,
    full_refresh,
    refresh_decision,
    schema_drift as compare_columns,
)
from ..session import reliable_checkpoint
from ..sources.metadata import column_metadata, column_types
from ..sources.store import Warehouse, bucket_of
from ..sources.tables import Tables, table_path

WORK_REPORT_COLUMNS = ("id", "worked_at", "worker", "hours", "extra_hours")
WORK_REPORT_KEYS = ("id",)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("source_label", T.StringType()),
        T.StructField("n_new", T.LongType()),
        T.StructField("n_deleted", T.LongType()),
        T.StructField("n_changed", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("synced_at", T.TimestampNTZType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("stamped", T.BooleanType()),  # also the dataset's freshness stamp
    ]
)


@dataclass(frozen=True)
class SyncOutcome:
    n_new: int
    n_deleted: int
    n_changed: int
    mode: str
    reason: str
    rows_after: int
    version: str


def _saved_columns_name(name: str) -> str:
    return f"{name}__columns"


def sync_replica(
    warehouse: Warehouse,
    name: str,
    source: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    threshold: int | None = DEFAULT_THRESHOLD,
    propagate_deletes: bool = True,
    layer: str = "ods",
    run_id: str | None = None,
    step: int = 1,
    source_label: str | None = None,
    stamp: bool = True,
    buckets: int | None = None,
    count_repeats: bool = False,
) -> SyncOutcome:
    """Bring ``layer.name`` up to ``source``; see the module docstring.

    The replica is bucketed by ``keys`` into ``buckets`` buckets (default: the session's shuffle
    partitions, fixed at the first full load). An incremental refresh rewrites only the buckets
    holding keys it removes or fetches.

    The target counts as drifted when the column list saved at its last full load is missing or
    differs from the target's columns, or when the source's columns differ from the target's.
    With ``count_repeats`` a key is also fetched again when its rows only repeat more or less often;
    the counts leave such keys out.

    A missing or drifted target is refreshed fully; its counts are still computed (against the
    columns both sides share) but the change set is not materialised, as nothing reads it twice.
    """
    spark = warehouse.spark
    started = time.time()
    exists = warehouse.exists(layer, name)
    target = warehouse.read(layer, name) if exists else None
    m = warehouse.manifest(layer, name) if exists else None
    drifted = False
    if exists:
        own = {(f.name, f.dataType.simpleString()) for f in target.schema.fields}
        incoming = {(f.name, f.dataType.simpleString()) for f in source.schema.fields}
        saved = None
        if m is not None:
            # a bucketed table's manifest keeps the schema of its last full load
            saved = {(f.name, f.dataType.simpleString()) for f in T.StructType.fromJson(m["schema"]).fields}
        elif warehouse.exists("meta", _saved_columns_name(name)):
            cols = warehouse.read("meta", _saved_columns_name(name)).collect()
            saved = {(r["name"], r["type"].lower()) for r in cols}
        drifted = saved != own or incoming != own
    if target is not None and not drifted:
        changes = reliable_checkpoint(change_set(source, target, keys, compare, count_repeats), spark)
    elif target is not None:
        shared = [c for c in source.columns if c in target.columns]
        shared_compare = None if compare is None else [c for c in compare if c in shared]
        changes = change_set(source.select(*shared), target.select(*shared), keys, shared_compare)
    else:
        changes = None
    if changes is None:
        # first load: the refresh is full whatever the counts; every distinct key is new, and
        # they are counted from the written replica below rather than by computing the source twice
        d = {"n_new": None, "n_deleted": 0, "n_changed": 0, "mode": "full", "reason": "no_target"}
    else:
        bucketed = m is not None and list(m["keys"]) == list(keys) and not drifted
        moving = ["new", "changed", "recounted"] + ["deleted"] * propagate_deletes
        # the buckets an incremental refresh would rewrite, found in the same pass as the counts;
        # at most one value per bucket
        extra = (
            [F.collect_set(F.when(F.col("change_type").isin(*moving), bucket_of(keys, m["buckets"]))).alias("_touched")]
            if bucketed
            else []
        )
        d = refresh_decision(changes, threshold, exists, not drifted, extra_aggs=extra).first()
    n_buckets = buckets or default_buckets(spark)
    if d["mode"] == "full":
        result = full_refresh(target, source, keys, propagate_deletes)
        version, rows_after = warehouse.replace_bucketed(result, layer, name, keys, n_buckets)
    elif m is None or list(m["keys"]) != list(keys):
        result = apply_changes(target, source, changes, keys, propagate_deletes)
        version, rows_after = warehouse.replace_bucketed(result, layer, name, keys, n_buckets)
    else:
        touched = list(d["_touched"])
        part = warehouse.read_buckets(layer, name, touched)
        result = apply_changes(part, source, changes, keys, propagate_deletes)
        version, rows_after = warehouse.update_buckets(result, layer, name, touched)
    if d["n_new"] is None:
        d["n_new"] = warehouse.read(layer, name).select(*keys).distinct().count()
    audit = spark.createDataFrame(
        [
            (
                run_id or uuid.uuid4().hex, name, step, source_label, d["n_new"], d["n_deleted"], d["n_changed"],
                d["mode"], d["reason"], rows_after, datetime.now(), time.time() - started, stamp,
            )
        ],
        AUDIT_SCHEMA,
    )
    warehouse.append(audit.coalesce(1), *Warehouse.AUDIT_TABLE)
    return SyncOutcome(d["n_new"], d["n_deleted"], d["n_changed"], d["mode"], d["reason"], rows_after, version)


def default_buckets(spark: SparkSession) -> int:
    """Bucket count of a new replica: the session's shuffle partitions, sized for the cluster."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def replace_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    layer: str = "ods",
    stamp: bool = True,
    keys: Sequence[str] | None = None,
    buckets: int | None = None,
) -> str:
    """Full extract: replace the table whole (the new version is complete before it is committed).

    With ``keys`` the table is bucketed by them, ready for incremental refreshes."""
    if keys:
        # the manifest records the schema of this full load
        version = warehouse.replace_bucketed(df, layer, name, keys, buckets or default_buckets(warehouse.spark))[0]
    else:
        version = warehouse.replace(df, layer, name)
        warehouse.replace(column_types(df).coalesce(1), "meta", _saved_columns_name(name))
    if stamp:
        warehouse.stamp_freshness(name)
    return version


# --- work-hour reports ------------------------------------------------------------------------


def snapshot(snaps: DataFrame, snap_no: int) -> DataFrame:
    return snaps.where(F.col("snap_no") == F.lit(snap_no)).select(*WORK_REPORT_COLUMNS)


def newest_snapshot(snaps: DataFrame) -> DataFrame:
    """Rows of the largest ``snap_no``, fetched first so that the scan can skip all other snapshots."""
    newest = snaps.agg(F.max("snap_no")).first()[0]
    return snaps.where(F.col("snap_no") == F.lit(newest)).select(*WORK_REPORT_COLUMNS)


def work_report_extract(snaps: DataFrame, as_of: datetime = DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """The last ``months`` of worker lines of the newest snapshot, legacy five-character codes
    prefixed with ``E0``. Repeated rows and repeated ids are kept."""
    since = add_months(as_of, -months)
    rows = newest_snapshot(snaps).where(F.col("worked_at") >= ts_lit(since))
    return rows.withColumn("worker", normalize_code("worker", 5, "E0")).select(*WORK_REPORT_COLUMNS)


def snap_numbers(snaps: DataFrame) -> list[int]:
    """The snapshot numbers present, ascending (a handful of values, not rows of data)."""
    return [r[0] for r in snaps.select("snap_no").distinct().orderBy("snap_no").collect()]


def replay_snapshots(
    warehouse: Warehouse,
    snaps: DataFrame,
    name: str,
    snap_nos: Sequence[int] | None = None,
    propagate_deletes: bool = True,
    threshold: int | None = DEFAULT_THRESHOLD,
) -> tuple[str, list[SyncOutcome]]:
    """Rebuild a replica from archived extracts: the first as a full load, then each following
    snapshot synced in order. Returns the run id (its audit rows carry it) and the outcomes."""
    run_id = uuid.uuid4().hex
    nos = list(snap_nos) if snap_nos is not None else snap_numbers(snaps)
    outcomes = []
    first = snapshot(snaps, nos[0])
    replace_table(warehouse, name, first, stamp=False, keys=WORK_REPORT_KEYS)
    for i, no in enumerate(nos[1:], start=1):
        outcomes.append(
            sync_replica(
                warehouse, name, snapshot(snaps, no), WORK_REPORT_KEYS, threshold=threshold,
                propagate_deletes=propagate_deletes, run_id=run_id, step=i, source_label=f"{nos[i - 1]}->{no}",
            )
        )
    return run_id, outcomes


# --- jobs -------------------------------------------------------------------------------------


def snapshot_changes(snaps: DataFrame, a: int, b: int) -> DataFrame:
    """Change set from snapshot ``a`` (the target side) to ``b`` (the source side), one scan."""
    both = snaps.where(F.col("snap_no").isin(a, b)).select(
        *WORK_REPORT_COLUMNS,
        (F.col("snap_no") == F.lit(a)).cast("int").alias("_t"),
        (F.col("snap_no") == F.lit(b)).cast("int").alias("_s"),
    )
    payload = [c for c in WORK_REPORT_COLUMNS if c not in WORK_REPORT_KEYS]
    return change_set_of_sides(both, WORK_REPORT_KEYS, payload)


def snapshot_diff(spark: SparkSession, base: str, a: int = 1, b: int = 2) -> DataFrame:
    """Report ids that are new, deleted or changed from work-report snapshot ``a`` to ``b``."""
    return snapshot_changes(Tables(spark, base).work_report_snaps, a, b)


def refresh_decision_job(
    spark: SparkSession,
    base: str,
    a: int = 1,
    b: int = 2,
    threshold: int | None = DEFAULT_THRESHOLD,
    target_exists: bool = True,
    schema_matches: bool = True,
) -> DataFrame:
    """Full or incremental refresh for syncing snapshot ``a`` to ``b``, with the counts behind it."""
    changes = snapshot_changes(Tables(spark, base).work_report_snaps, a, b)
    return refresh_decision(changes, threshold, target_exists, schema_matches)


def _replayed(spark: SparkSession, base: str, name: str, a: int, b: int, propagate: bool, threshold) -> DataFrame:
    warehouse = Warehouse(spark)
    replay_snapshots(warehouse, Tables(spark, base).work_report_snaps, name, [a, b], propagate, threshold)
    return warehouse.read("ods", name).select(*WORK_REPORT_COLUMNS)


def incremental_sync(
    spark: SparkSession, base: str, a: int = 1, b: int = 2, threshold: int | None = DEFAULT_THRESHOLD
) -> DataFrame:
    """A replica holding snapshot ``a`` brought up to ``b``; only changed report groups move."""
    return _replayed(spark, base, "work_reports_synced", a, b, True, threshold)


def retaining_sync(
    spark: SparkSession, base: str, a: int = 1, b: int = 2, threshold: int | None = DEFAULT_THRESHOLD
) -> DataFrame:
    """As :func:`incremental_sync`, but reports that left the source stay in the replica."""
    return _replayed(spark, base, "work_reports_history", a, b, False, threshold)


def sync_audit(spark: SparkSession, base: str, threshold: int | None = DEFAULT_THRESHOLD) -> DataFrame:
    """Audit trail of syncing the work-report replica through all snapshots in order."""
    warehouse = Warehouse(spark)
    run_id, _ = replay_snapshots(warehouse, Tables(spark, base).work_report_snaps, "work_reports_audited", None, True, threshold)
    audit = warehouse.read_appended(*Warehouse.AUDIT_TABLE, AUDIT_SCHEMA).where(F.col("run_id") == run_id)
    steps = F.split(F.col("source_label"), "->")
    return audit.select(
        steps[0].cast("int").alias("from_snap"),
        steps[1].cast("int").alias("to_snap"),
        "n_new",
        "n_deleted",
        "n_changed",
        "mode",
        "rows_after",
    )


def extract_work_reports(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Extract the newest snapshot's last 24 months into the work-report replica, group-wise."""
    extract = work_report_extract(Tables(spark, base).work_report_snaps, as_of)
    warehouse = Warehouse(spark)
    sync_replica(warehouse, "work_reports", extract, WORK_REPORT_KEYS, propagate_deletes=False)
    return extract


def monthly_work_hours(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly reported and extra hours per worker over the extracted 24-month window."""
    rows = work_report_extract(Tables(spark, base).work_report_snaps, as_of)
    return rows.groupBy("worker", F.trunc(F.to_date("worked_at"), "month").alias("month")).agg(
        F.sum("hours").cast("decimal(20,2)").alias("hours"),
        F.coalesce(F.sum("extra_hours"), F.lit(0)).cast("decimal(20,2)").alias("extra_hours"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("id").alias("n_reports"),
    )


SAVED_DEFECT_REPORT_COLUMNS_DROP = "project_short"


def default_saved_columns(current: DataFrame) -> DataFrame:
    """The saved list the drift check compares with by default: the current list without
    ``project_short``, ``description`` typed ``varchar(200)``, and a ``legacy_flag int``."""
    saved = current.where(F.col("name") != SAVED_DEFECT_REPORT_COLUMNS_DROP).select(
        "name", F.when(F.col("name") == "description", F.lit("varchar(200)")).otherwise(F.col("type")).alias("type")
    )
    extra = current.sparkSession.createDataFrame([("legacy_flag", "int")], "name string, type string")
    return saved.unionByName(extra)


def schema_drift(spark: SparkSession, base: str, saved: DataFrame | None = None) -> DataFrame:
    """Differences between defect_reports' columns and the list saved at its last full load."""
    current = column_types(spark.read.parquet(table_path(base, "defect_reports")))
    return compare_columns(current, saved if saved is not None else default_saved_columns(current))


def permit_column_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Column name, type and nullability of the permits table as read."""
    return column_metadata(spark.read.parquet(f"{base.rstrip('/')}/permits.parquet"))
