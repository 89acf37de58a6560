"""Continuous jobs: results after stops and restarts equal the batch results."""

import os
import tempfile
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from depotline.operators.workflow import workflow_instances
from depotline.plans.defects import ticket_milestones
from depotline.plans.replication import WORK_REPORT_COLUMNS
from depotline.sources.store import Warehouse
from depotline.sources.tables import SCHEMAS, Tables
from depotline.streaming.milestones import milestone_table, run_milestone_stream
from depotline.streaming.snapshots import run_snapshot_stream

from .conftest import assert_same_rows, data_dir


def _feed_dir():
    return tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")


def _land(df, path):
    """Land one file in the feed folder, as an upstream extract would."""
    pq.write_table(df.toArrow(), path)


def _write_snapshots(snaps, feed, numbers):
    for no in numbers:
        _land(snaps.where(F.col("snap_no") == no), os.path.join(feed, f"snap_{no}.parquet"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_snapshot_stream_with_restart(spark):
    base = data_dir("sf0.001")
    snaps = Tables(spark, base).work_report_snaps
    feed = _feed_dir()
    wh = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir") + "/stream_test")
    _write_snapshots(snaps, feed, [1, 2])
    run_snapshot_stream(spark, feed, "replica", True, warehouse=wh, file_glob="snap_*")
    after_two = _rows(wh.read("ods", "replica"))
    assert after_two == _rows(snaps.where("snap_no = 2").select(*WORK_REPORT_COLUMNS))
    # Restart with nothing new: nothing changes and no snapshot is applied again.
    run_snapshot_stream(spark, feed, "replica", True, warehouse=wh, file_glob="snap_*")
    assert _rows(wh.read("ods", "replica")) == after_two
    _write_snapshots(snaps, feed, [3, 4])
    run_snapshot_stream(spark, feed, "replica", True, warehouse=wh, file_glob="snap_*")
    final = _rows(wh.read("ods", "replica"))
    assert final == _rows(snaps.where("snap_no = 4").select(*WORK_REPORT_COLUMNS))
    # every snapshot was applied exactly once: one audit row each, with its number as the step
    applied = sorted(r.step for r in wh.read_appended(*Warehouse.AUDIT_TABLE).where("dataset = 'replica'").collect())
    assert applied == [1, 2, 3, 4]


def test_retaining_stream_keeps_latest_rows_of_every_id(spark):
    base = data_dir("sf0.001")
    snaps = Tables(spark, base).work_report_snaps
    feed = _feed_dir()
    wh = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir") + "/stream_history_test")
    _write_snapshots(snaps, feed, [1, 2, 3])
    run_snapshot_stream(spark, feed, "history", False, warehouse=wh, file_glob="snap_*")
    _write_snapshots(snaps, feed, [4])
    run_snapshot_stream(spark, feed, "history", False, warehouse=wh, file_glob="snap_*")
    latest = snaps.groupBy("id").agg(F.max("snap_no").alias("snap_no"))
    expected = snaps.join(latest, ["id", "snap_no"]).select(*WORK_REPORT_COLUMNS)
    assert _rows(wh.read("ods", "history")) == _rows(expected)


def test_snapshot_that_spans_files_is_applied_whole(spark):
    snaps = Tables(spark, data_dir("sf0.001")).work_report_snaps
    feed = _feed_dir()
    wh = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir") + "/stream_split_test")
    _write_snapshots(snaps, feed, [1])
    half = F.xxhash64("id", "worker") % 2 == 0
    _land(snaps.where((F.col("snap_no") == 2) & half), os.path.join(feed, "snap_2a.parquet"))
    run_snapshot_stream(spark, feed, "split", True, warehouse=wh, file_glob="snap_*")
    # The run stopped between the two files of the second snapshot.
    _land(snaps.where((F.col("snap_no") == 2) & ~half), os.path.join(feed, "snap_2b.parquet"))
    run_snapshot_stream(spark, feed, "split", True, warehouse=wh, file_glob="snap_*")
    assert _rows(wh.read("ods", "split")) == _rows(snaps.where("snap_no = 2").select(*WORK_REPORT_COLUMNS))


def test_milestone_stream_with_restart_equals_batch(spark):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    feed = _feed_dir()
    log = t.flow_log
    # The log arrives in two parts; the second holds late rows for tickets already seen.
    _land(log.where(F.col("id") % 2 == 0), os.path.join(feed, "log_1.parquet"))
    instances = workflow_instances(t.flow_instances, t.defect_reports)
    wh = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir") + "/milestone_test")
    run_milestone_stream(spark, feed, "ms", file_glob="log_*", warehouse=wh)
    _land(log.where(F.col("id") % 2 == 1), os.path.join(feed, "log_2.parquet"))
    run_milestone_stream(spark, feed, "ms", file_glob="log_*", warehouse=wh)
    streamed = milestone_table(spark, instances, "ms", warehouse=wh)
    assert_same_rows(streamed.collect(), ticket_milestones(spark, base).collect())


def test_instance_that_arrives_after_its_log_rows_gets_its_times(spark):
    base = data_dir("sf0.001")
    t = Tables(spark, base)
    feed = _feed_dir()
    instances = workflow_instances(t.flow_instances, t.defect_reports)
    early, late = (instances.where(F.pmod(F.xxhash64("instance_id"), F.lit(2)) == k).cache() for k in (0, 1))
    wh = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir") + "/late_instance_test")
    _land(t.flow_log, os.path.join(feed, "log_1.parquet"))
    run_milestone_stream(spark, feed, "late", file_glob="log_*", warehouse=wh)
    before = milestone_table(spark, early, "late", warehouse=wh)
    assert before.count() == early.select("ticket_no").distinct().count()
    after = milestone_table(spark, early.union(late), "late", warehouse=wh)
    assert_same_rows(after.collect(), ticket_milestones(spark, base).collect())


def test_milestone_table_is_the_only_state_and_keeps_the_latest_times(spark):
    feed = _feed_dir()
    wh = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir") + "/milestone_state_test")
    schema = SCHEMAS["flow_log"]
    day = lambda d: datetime(2024, 1, d)
    submit, consent = ("report submitted", "submit"), ("reporter", "Consent")
    arrivals = [
        [(1, 10, day(5), *submit, "E1"), (2, 20, day(5), *consent, "E1"), (3, None, day(5), *submit, "E1")],
        # late, repeated and newer rows, an unknown instance, and rows that are no milestone
        [(1, 10, day(5), *submit, "E1"), (4, 10, day(2), *submit, "E1"), (5, 20, day(9), *consent, "E1"), (6, 20, None, *submit, "E1"),
         (7, 30, day(1), *submit, None), (8, 40, day(1), "reporter", None, "E1"), (3, None, day(5), *submit, "E1")],
        [(9, 50, day(1), "archive", "submit", "E1")],
    ]
    for k, rows in enumerate(arrivals):
        _land(spark.createDataFrame(rows, schema), os.path.join(feed, f"log_{k}.parquet"))
        query = run_milestone_stream(spark, feed, "state", file_glob="log_*", warehouse=wh)
        assert query.lastProgress["stateOperators"] == []
    times = wh.read("dwd", "state").select("instance_id", "report_submitted_at", "accepted_at")
    assert _rows(times) == Counter([(10, day(5), None), (20, None, day(9)), (30, day(1), None), (None, day(5), None)])
