"""The backlog by day, recurring defects and the project overview against plain Python over their inputs."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from depotline.functions.time import DEFAULT_AS_OF
from depotline.plans import defect_history, defects, project_overview
from depotline.sources.tables import Tables

from .conftest import data_dir

OPEN_CODES = {stage.name: (stage.document, stage.open_code) for stage in defects.STAGES}


@pytest.fixture(params=["sf0.001", "odd"])
def tables(spark, request):
    return Tables(spark, data_dir(request.param))


def newest_documents(tables):
    """The report and treatment of each ticket with the largest id."""
    found = defaultdict(dict)
    for kind, rows in (("report", tables.defect_reports), ("treatment", tables.defect_treatments)):
        for row in sorted(rows.collect(), key=lambda row: row["id"]):
            found[row["ticket_no"]][kind] = row
    return found


def is_open(documents, ticket, stage):
    kind, code = OPEN_CODES[stage]
    return kind in documents[ticket] and documents[ticket][kind]["bill_status"] == code


def test_backlog_against_counting_each_day(spark, tables):
    documents = newest_documents(tables)
    rows = [
        row for row in defects.stage_sla(spark, tables.base).collect()
        if row["start_at"] and (row["end_at"] >= row["start_at"] if row["end_at"] else is_open(documents, row["ticket_no"], row["stage"]))
    ]
    got = {(row["stage"], row["day"]): tuple(row)[2:] for row in defect_history.defect_backlog_history(spark, tables.base).collect()}
    first = min(row["start_at"] for row in rows).date()
    days = [first + timedelta(days=n) for n in range((DEFAULT_AS_OF.date() - first).days + 1)]
    assert set(got) == {(stage, day) for stage in OPEN_CODES for day in days}
    by_stage = defaultdict(list)
    for row in rows:
        by_stage[row["stage"]].append(row)
    for (stage, day), counts in got.items():
        midnight = datetime.combine(day + timedelta(days=1), datetime.min.time())
        mine = by_stage[stage]
        left = [row for row in mine if row["start_at"] < midnight and (row["end_at"] is None or row["end_at"] >= midnight)]
        assert counts == (
            sum(row["start_at"].date() == day for row in mine), sum(row["end_at"] is not None and row["end_at"].date() == day for row in mine),
            len(left), sum(row["due_at"] < midnight for row in left),
        )


def test_backlog_without_tickets_is_empty(spark, tables):
    stages = defects.with_sla(
        defects.stage_rows(defects.ticket_frame(defects.DefectInputs.read(spark, tables.base))),
        defects.WorkCalendar(spark, tables.holiday_overrides), DEFAULT_AS_OF,
    )
    assert defect_history.backlog_by_day(stages.where("false"), DEFAULT_AS_OF).collect() == []
    assert defect_history.backlog_by_day(stages, datetime(1999, 1, 1)).collect() == []


def test_recurrences_count_others_in_time_only(spark):
    at = lambda day, hour=0: datetime(2024, 1, 1) + timedelta(days=day, hours=hour)
    tickets = {
        "a": (at(0), at(5)), "b": (at(5), at(6)), "c": (at(5, 1), None), "d": (at(35), at(90)), "e": (at(35, 1), at(34)), "f": (at(5, 1), at(5)),
    }
    rows = [(ticket, created, "p", "c", "x", "", repaired) for ticket, (created, repaired) in tickets.items()]
    columns = "ticket_no string, created_at timestamp_ntz, project string, component string, cause_l1 string, cause_l2 string, repaired_at timestamp_ntz"
    frame = spark.createDataFrame([*rows, ("z", at(6), "other", "c", "x", "", at(5))], columns)
    for days in (1, 7, 30, 400):
        expected = {("z", 0, None, None)}
        for ticket, (_, repaired) in tickets.items():
            later = sorted(
                (created, other) for other, (created, _) in tickets.items()
                if repaired and other != ticket and repaired < created <= repaired + timedelta(days=days)
            )
            if repaired:
                expected.add((ticket, len(later), *(later[0][::-1] if later else (None, None))))
        got = defect_history.recurrences(frame, days).select("ticket_no", "n_again", "next_ticket_no", "next_at").collect()
        assert {tuple(row) for row in got} == expected and len(got) == len(expected)
    with pytest.raises(ValueError):
        defect_history.recurrences(frame, 0)


def test_overview_against_plain_counts(spark, tables):
    expected = defaultdict(Counter)

    def add(project, **counts):
        if project and project.strip():
            expected[project.strip()].update(counts)

    documents = newest_documents(tables)
    statuses = defaultdict(Counter)
    for row in defects.stage_sla(spark, tables.base).collect():
        statuses[row["ticket_no"]][row["status"]] += 1
    for ticket, found in documents.items():
        late, on_time = statuses[ticket]["late"], statuses[ticket]["on_time"]
        opened = any(is_open(documents, ticket, stage) for stage in OPEN_CODES)
        if "report" in found:
            add(found["report"]["project"], tickets=1, open_tickets=int(opened), stages_decided=late + on_time, stages_late=late)
    for row in tables.defect_reports.collect():
        add(row["project"])
    on_site = {"entered", "working", "temporarily out", "work finished"}
    for row in tables.permits.collect():
        approved = row["bill_status"] == "C"
        add(row["project"], n_permits=int(row["bill_status"] != "A"), permits_on_site=int(approved and row["work_status"] in on_site))
    for row in tables.wire_labels.collect():
        add(row["project"], n_labels=1)
    got = project_overview.project_overview(spark, tables.base).collect()
    assert len(got) == len(expected)
    for row in got:
        counts = expected[row["project"]]
        assert {name: row[name] for name in project_overview.COUNTS} == {name: counts[name] for name in project_overview.COUNTS}
        assert row["late_rate"] == (100 * counts["stages_late"] / counts["stages_decided"] if counts["stages_decided"] else None)
    again = project_overview.project_overview(spark, tables.base)
    assert again.agg(F.count("*")).first()[0] == len(got)
