"""Treatment sync, report history, reconciliation and staff reports on rows made up or damaged for the tests."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from depotline.plans import audits, defects, replication, staff_reports, treatment_sync, work_report_history
from depotline.sources.store import Warehouse
from depotline.sources.tables import Tables

from .conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def tables(spark, request):
    return Tables(spark, data_dir(request.param))


def plain(df):
    return Counter(tuple(row) for row in df.collect())


def test_edited_report_refetches_its_treatments_only(spark, tables, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    treatments, reports = tables.defect_treatments, tables.defect_reports
    treatment_sync.sync_treatments(warehouse, treatments, reports, "treated")
    ticket, n = treatments.join(reports, "ticket_no", "left_semi").groupBy("ticket_no").count().orderBy(F.desc("count"), "ticket_no").first()
    hit = F.col("ticket_no") == ticket
    edited = reports.withColumns({
        "project": F.when(hit, "edited").otherwise(F.col("project")),
        "modified_at": F.when(hit, F.lit("2031-01-01").cast("timestamp_ntz")).otherwise(F.col("modified_at")),
    })
    outcome = treatment_sync.sync_treatments(warehouse, treatments, edited, "treated")
    assert (outcome.mode, outcome.n_new, outcome.n_deleted, outcome.n_changed) == ("incremental", 0, 0, n)
    stored = warehouse.read("ods", "treated")
    assert stored.where("project = 'edited'").count() == n
    assert plain(stored) == plain(treatment_sync.treatments_with_reports(treatments, edited))
    again = treatment_sync.sync_treatments(warehouse, treatments, edited, "treated")
    assert (again.n_new, again.n_deleted, again.n_changed) == (0, 0, 0)


def test_every_snapshot_can_be_rebuilt(tables):
    snaps = tables.work_report_snaps.where("snap_no <> 3")  # skipped numbers don't matter
    history = work_report_history.validity_intervals(snaps).cache()
    for no in (1, 2, 4):
        assert plain(work_report_history.rebuild_snapshot(history, no)) == plain(replication.snapshot(snaps, no))


def test_lines_that_vanish_return_or_repeat(spark):
    day = datetime(2024, 1, 1)
    at = {"a": [1, 3, 4], "b": [1, 1, 2, 2, 3, 4], "c": [4]}
    rows = [(no, key, day, "w", 1, None) for key, places in at.items() for no in places]
    snaps = spark.createDataFrame(rows, "snap_no int, id string, worked_at timestamp_ntz, worker string, hours int, extra_hours int")
    found = work_report_history.validity_intervals(snaps).select("id", "copies", "from_snap", "to_snap")
    assert plain(found) == Counter([("a", 1, 1, 2), ("a", 1, 3, None), ("b", 2, 1, 3), ("b", 1, 3, None), ("c", 1, 4, None)])


def test_dropping_versions_leaves_the_others(spark, tables):
    table = work_report_history.store_versions(spark, tables.work_report_snaps, "pruned_in_test")
    assert table.keep_newest(2) == [1, 2] and table.keep_newest(2) == []
    for no in (3, 4):
        kept = table.read().where(F.col("snap_no") == no).select(*replication.WORK_REPORT_COLUMNS)
        assert set(plain(kept)) == set(plain(replication.snapshot(tables.work_report_snaps, no)))
    with pytest.raises(ValueError):
        table.keep_newest(0)


def test_reconciliation_sees_damage(spark):
    source = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "c")], "id int, name string")
    replica = spark.createDataFrame([("a", 1), (None, 2), (None, 2), ("x", 3)], "name string, id int")
    assert tuple(audits.compare_rows(source, replica).first()) == (5, 4, 3, 2)
    assert tuple(audits.compare_rows(source, source).first()) == (5, 5, 0, 0)
    assert tuple(audits.compare_rows(source.where("false"), source.where("false")).first()) == (0, 0, 0, 0)


def test_damaged_replicas_are_mended(spark):
    base = data_dir("sf0.001")
    audits.replica_reconciliation(spark, base)
    warehouse, tables = Warehouse(spark), Tables(spark, base)
    permits = warehouse.read("ods", "permits")
    n = permits.count()
    lowest = permits.agg(F.min("id")).first()[0]
    damaged = permits.where(F.col("id") != lowest).withColumn("headcount", F.when(F.col("id") % 7 == 0, -1).otherwise(F.col("headcount")))
    n_edited = damaged.where("headcount = -1").count()
    replication.replace_table(warehouse, "permits", damaged, keys=["id"])
    found = {row["dataset"]: tuple(row)[1:] for row in audits.reconcile(warehouse, tables).collect()}
    assert found["permits"] == (n, n - 1, n_edited + 1, n_edited)
    assert all(row["missing_rows"] == row["surplus_rows"] == 0 for row in audits.replica_reconciliation(spark, base).collect())


def test_broken_references_are_kept(spark, tables):
    counts = {row["reference"]: row for row in audits.reference_integrity_audit(spark, tables.base).collect()}
    broken = Warehouse(spark).read("meta", "broken_references").collect()
    assert len(counts) == 14 and sum(row["n_broken_values"] for row in counts.values()) == len(broken)
    known = {row[0] for row in tables.staff.select("employee_no").collect()}
    reporters = {row[0] for row in tables.defect_reports.select("reporter").collect()} - known
    assert {row["value"] for row in broken if row["reference"] == "defect_reports.reporter"} == reporters - {None}


def test_repeated_and_unknown_names_change_nothing(spark):
    staff = spark.createDataFrame(
        [(1, "E000001", "a", True, "x", "u", None, None), (2, "00002", "b", True, "x", "u", None, None), (3, "E000003", "c", True, "x", "v", None, None),
         (4, "E000002", "b", False, "x", "v", None, None), (5, "E000004", "d", True, "y", "w", None, None)],
        "id int, employee_no string, name string, is_primary boolean, org_l1 string, org_l2 string, team string, modified_at timestamp_ntz",
    )
    rows = [("p", "E000001", "00002, E000001 ,,E999999,　E000003"), ("q", None, None), ("r", "E000002", "E000002")]
    proposals = spark.createDataFrame(rows, "id string, proposer_no string, co_proposers string")
    got = plain(staff_reports.participation(proposals, staff))
    assert got == Counter([("x", "u", 2, 2, 2, 100.0), ("x", "v", 1, 1, 1, 100.0), ("y", "w", 1, 0, 0, 0.0)])


def test_scorecard_against_plain_sums(spark, tables):
    code = lambda c: c if c is None or len(c.rstrip(" ")) != 5 else "E0" + c
    figures = defaultdict(lambda: [0, 0, 0, 0, 0])

    def add(person, at, place, value=1):
        if person is not None and at is not None:
            figures[code(person), at.date().replace(day=1)][place] += value

    for row in replication.work_report_extract(tables.work_report_snaps).collect():
        add(row["worker"], row["worked_at"], 0, row["hours"] + (row["extra_hours"] or 0))
    for row in {row["id"]: row for row in tables.flow_log.collect()}.values():
        add(row["operator_no"], row["ts"], 1)
    for row in tables.proposals.collect():
        add(row["proposer_no"], row["submitted_at"], 2)
    owners = {(row["ticket_no"], row["stage"]): row["owner_no"] for row in defects.stage_owners(spark, tables.base).collect()}
    for row in defects.stage_sla(spark, tables.base).collect():
        if row["status"] in ("on_time", "late"):
            add(owners[row["ticket_no"], row["stage"]], row["start_at"], 3)
            add(owners[row["ticket_no"], row["stage"]], row["start_at"], 4, int(row["status"] == "on_time"))
    people = {}
    for row in tables.staff.where("employee_no IS NOT NULL").collect():
        rank = (bool(row["is_primary"]), row["modified_at"], row["id"])
        people[code(row["employee_no"])] = max(people.get(code(row["employee_no"]), (rank, row)), (rank, row), key=lambda some: some[0])
    got = staff_reports.staff_month_scorecard(spark, tables.base).collect()
    assert {(row["employee_no"], row["month"]): list(row)[5:] for row in got} == figures and len(got) == len(figures)
    for row in got:
        person = people.get(row["employee_no"], (None, None))[1]
        assert (row["name"], row["org_l2"], row["team"]) == ((person["name"], person["org_l2"], person["team"]) if person else (None,) * 3)
