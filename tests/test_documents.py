"""Published documents, column lists and replica syncs against the source rows read directly."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from depotline.plans import defects, permits, proposals, replication

from .conftest import data_dir

EPOCH = datetime(1970, 1, 1)
PERMIT_STATUS = {"A": "draft", "B": "submitted", "C": "approved"}


def source_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def as_json_value(v):
    if isinstance(v, datetime):
        return (v - EPOCH) // timedelta(milliseconds=1)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_report_documents_carry_every_column(spark, folder):
    docs = {r["id"]: json.loads(r["doc"]) for r in defects.report_json_records(spark, folder).collect()}
    source = source_rows(folder, "defect_reports")
    assert len(docs) == len({r["id"] for r in source}) == len(source)
    for row in source:
        assert docs[row["id"]] == {k: as_json_value(v) for k, v in row.items()}


def test_permit_documents_decode_status(spark, folder):
    docs = {r["id"]: json.loads(r["doc"]) for r in permits.permit_detail(spark, folder).collect()}
    for row in source_rows(folder, "permits"):
        expected = {k: as_json_value(v) for k, v in row.items() if k != "bill_status"}
        expected["status"] = PERMIT_STATUS.get(row["bill_status"], "unknown")
        assert docs[row["id"]] == expected


def test_column_metadata_follows_the_read_schema(spark, folder):
    got = [tuple(r) for r in replication.permit_column_metadata(spark, folder).orderBy("position").collect()]
    schema = spark.read.parquet(f"{folder}/permits.parquet").schema
    assert [g[1] for g in got] == schema.names
    assert [g[0] for g in got] == list(range(1, len(schema.names) + 1))
    assert {g[1]: g[2] for g in got}["planned_start"] == "timestamp_ntz"
    assert {g[1]: g[2] for g in got}["headcount"] == "int"
    assert all(g[3] in ("YES", "NO") and g[4] is None for g in got)


def test_schema_drift_default_saved_list(spark, folder):
    got = {r["name"]: (r["current_type"], r["saved_type"], r["status"]) for r in replication.schema_drift(spark, folder).collect()}
    assert got == {
        "project_short": ("string", None, "added"),
        "description": ("string", "varchar(200)", "retyped"),
        "legacy_flag": (None, "int", "removed"),
    }


def test_scorecard_nests_team_rows(spark, folder):
    card = {r["department"]: r for r in proposals.improvement_scorecard(spark, folder).collect()}
    rollup = {r["department"]: r for r in proposals.attainment_rollup(spark, folder).collect()}
    teams = proposals.target_attainment(spark, folder).collect()
    assert set(card) == set(rollup)
    for dept, row in card.items():
        for c in ("target", "done", "gap", "rate"):
            assert row[c] == rollup[dept][c]
        expected = sorted(
            ((t["team"], t["target"], t["done"], t["gap"], t["rate"]) for t in teams if t["department"] == dept),
            key=lambda x: (x[0] is None, x[0]),
        )
        assert [tuple(s) for s in row["sub"]] == expected


def test_sync_audit_counts_follow_the_snapshot_diffs(spark, folder):
    audit = {r["to_snap"]: r for r in replication.sync_audit(spark, folder).collect()}
    snaps = sorted({r["snap_no"] for r in source_rows(folder, "work_report_snaps")})
    assert sorted(audit) == snaps[1:]
    for a, b in zip(snaps, snaps[1:]):
        diff = Counter(r["change_type"] for r in replication.snapshot_diff(spark, folder, a, b).collect())
        row = audit[b]
        assert row["from_snap"] == a
        assert (row["n_new"], row["n_deleted"], row["n_changed"]) == (diff["new"], diff["deleted"], diff["changed"])
        assert row["mode"] == ("full" if diff["new"] + diff["changed"] >= 2000 else "incremental")


def test_incremental_sync_reaches_snapshot_b(spark, folder):
    rows = source_rows(folder, "work_report_snaps")
    cols = ("id", "worked_at", "worker", "hours", "extra_hours")
    b = [tuple(r[c] for c in cols) for r in rows if r["snap_no"] == 2]
    got = [tuple(r) for r in replication.incremental_sync(spark, folder).collect()]
    assert set(got) == set(b)
    # groups that moved come from b with b's multiplicity
    diff = {r["id"] for r in replication.snapshot_diff(spark, folder, 1, 2).collect()}
    moved_got = Counter(t for t in got if t[0] in diff)
    moved_b = Counter(t for t in b if t[0] in diff)
    assert moved_got == moved_b
