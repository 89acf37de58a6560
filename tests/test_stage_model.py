"""The five handling stages per ticket against a plain-Python model of the rules.

The model reads the tables with pyarrow and walks the calendar day by day: it shares no code
with the Spark jobs. It checks the instance list, the milestones, the stage bounds, deadlines,
working minutes and statuses, and the dashboard figures built on them.
"""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from depotline.plans import defects

from .conftest import data_dir

AS_OF = datetime(2024, 12, 20, 12, 0, 0)
SHIFTS = ((timedelta(hours=8, minutes=30), timedelta(hours=12)), (timedelta(hours=13, minutes=30), timedelta(hours=17, minutes=30)))
BUDGET = timedelta(minutes=120)
FLOWS = ("defect_report_flow", "defect_treatment_flow")
MILESTONES = {
    "report_submitted_at": ("defect_report_flow", "report submitted", "submit"),
    "treatment_submitted_at": ("defect_treatment_flow", "treatment submitted", "submit"),
    "diagnosed_at": ("defect_treatment_flow", "diagnostician", "Consent"),
    "reworked_at": ("defect_treatment_flow", "rework executor", "Consent"),
    "accepted_at": ("defect_treatment_flow", "reporter", "Consent"),
}
OPEN_CODES = {"response": ("r", "B"), "first_diagnosis": ("t", "A"), "second_diagnosis": ("t", "B"),
              "rework": ("t", "D"), "acceptance": ("t", "F")}
STAGES = list(OPEN_CODES)


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def blank(v):
    return v is None or v.strip() == ""


class Calendar:
    def __init__(self, overrides):
        rest, work = set(), set()
        for o in overrides:
            if o["is_rest"] is True:
                rest.add(o["day"])
            elif o["is_rest"] is False:
                work.add(o["day"])
        self.rest, self.work = rest, work

    def worked(self, d: date) -> bool:
        if d in self.rest:
            return False
        if d in self.work:
            return True
        return d.weekday() < 5

    def minutes(self, a, b):
        if a is None or b is None or b < a:
            return None
        total = timedelta(0)
        d = a.date()
        while d <= b.date():
            if self.worked(d):
                midnight = datetime.combine(d, datetime.min.time())
                for s, e in SHIFTS:
                    lo, hi = max(a, midnight + s), min(b, midnight + e)
                    if hi > lo:
                        total += hi - lo
            d += timedelta(days=1)
        return total / timedelta(minutes=1)

    def deadline(self, start, budget=BUDGET):
        if start is None:
            return None
        left = budget
        d = start.date()
        while True:
            if self.worked(d):
                midnight = datetime.combine(d, datetime.min.time())
                for s, e in SHIFTS:
                    lo, hi = max(start, midnight + s), midnight + e
                    if hi > lo:
                        if hi - lo >= left:
                            return lo + left
                        left -= hi - lo
            d += timedelta(days=1)


def status(due, end):
    if due is None:
        return None
    if end is None:
        return "pending" if AS_OF <= due else "late"
    return "on_time" if end <= due else "late"


def model(folder):
    reports, treatments = rows(folder, "defect_reports"), rows(folder, "defect_treatments")
    instances, log = rows(folder, "flow_instances"), rows(folder, "flow_log")
    cal = Calendar(rows(folder, "holiday_overrides"))

    root_process = {}
    for i in instances:
        if not blank(i["process"]):
            p = root_process.get(i["instance_id"])
            root_process[i["instance_id"]] = i["process"] if p is None else min(p, i["process"])
    live = {r["ticket_no"] for r in reports if r["bill_status"] is not None and r["bill_status"] != "A"}
    inst = set()
    for i in instances:
        if i["state"] == "finished":
            proc = i["process"]
        elif i["state"] == "running":
            proc = i["process"] if not blank(i["process"]) else root_process.get(i["root_id"])
        else:
            continue
        if proc in FLOWS and (proc != "defect_report_flow" or i["ticket_no"] in live):
            inst.add((proc, i["instance_id"], i["ticket_no"]))

    latest = defaultdict(lambda: None)
    by_instance = defaultdict(list)
    for proc, iid, ticket in inst:
        by_instance[iid].append((proc, ticket))
    for e in log:
        for name, (flow, activity, result) in MILESTONES.items():
            if e["activity"] == activity and e["result"] == result:
                for proc, ticket in by_instance.get(e["instance_id"], ()):
                    if proc == flow and (latest[(ticket, name)] is None or e["ts"] > latest[(ticket, name)]):
                        latest[(ticket, name)] = e["ts"]

    report_of, responded, treatment_of = {}, defaultdict(lambda: None), {}
    for r in reports:
        if r["ticket_no"] is None:
            continue
        if r["ticket_no"] not in report_of or r["id"] > report_of[r["ticket_no"]]["id"]:
            report_of[r["ticket_no"]] = r
        if r["responded_at"] is not None and (responded[r["ticket_no"]] is None or r["responded_at"] > responded[r["ticket_no"]]):
            responded[r["ticket_no"]] = r["responded_at"]
    for t in treatments:
        if t["ticket_no"] is None:
            continue
        if t["ticket_no"] not in treatment_of or t["id"] > treatment_of[t["ticket_no"]]["id"]:
            treatment_of[t["ticket_no"]] = t

    out = {}
    for ticket in set(report_of) | set(treatment_of):
        t = treatment_of.get(ticket)
        m = {name: latest[(ticket, name)] for name in MILESTONES}
        bounds = {
            "response": (m["report_submitted_at"], responded[ticket]),
            "first_diagnosis": (t["created_at"] if t else None, m["treatment_submitted_at"]),
            "second_diagnosis": (m["treatment_submitted_at"], m["diagnosed_at"]),
            "rework": (m["diagnosed_at"], m["reworked_at"]),
            "acceptance": (m["reworked_at"], m["accepted_at"]),
        }
        for stage, (start, end) in bounds.items():
            due = cal.deadline(start)
            minutes = cal.minutes(start, end) if start is not None else None
            doc = report_of.get(ticket) if OPEN_CODES[stage][0] == "r" else t
            is_open = doc is not None and doc["bill_status"] == OPEN_CODES[stage][1]
            out[(ticket, stage)] = (start, end, due, minutes, status(due, end), is_open)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = data_dir(request.param)
    return folder, model(folder)


def test_stage_rows_match_model(spark, case):
    folder, expected = case
    got = {
        (r["ticket_no"], r["stage"]): (r["start_at"], r["end_at"], r["due_at"], r["work_minutes"], r["status"])
        for r in defects.stage_sla(spark, folder, AS_OF).collect()
    }
    assert set(got) == set(expected)
    for key, (start, end, due, minutes, st, _open) in expected.items():
        g = got[key]
        assert g[:3] == (start, end, due), key
        assert (g[3] is None and minutes is None) or abs(g[3] - minutes) < 1e-6, key
        assert g[4] == st, key


def test_stage_summary_matches_model(spark, case):
    folder, expected = case
    month = datetime(AS_OF.year, AS_OF.month, 1)
    got = {r["stage"]: r for r in defects.stage_summary(spark, folder, AS_OF).collect()}
    for idx, stage in enumerate(STAGES, start=1):
        vals = [v for (_t, s), v in expected.items() if s == stage]
        minutes = [v[3] for v in vals if v[0] is not None and v[0] >= month and v[3] is not None]
        row = got[stage]
        assert row["idx"] == idx and row["budget_minutes"] == 120
        assert row["open_count"] == sum(1 for v in vals if v[5])
        if minutes:
            assert abs(row["avg_minutes"] - sum(minutes) / len(minutes)) < 1e-6
        else:
            assert row["avg_minutes"] is None


def test_on_time_by_team_matches_model(spark, case):
    folder, expected = case
    month = datetime(AS_OF.year, AS_OF.month, 1)
    team_of = {(r["ticket_no"], r["stage"]): r["team"] for r in defects.stage_owners(spark, folder).collect()}
    counts = defaultdict(lambda: [0, 0])
    for key, (start, _end, _due, _minutes, st, _open) in expected.items():
        team = team_of.get(key)
        if start is None or start < month or team is None:
            continue
        c = counts[(key[1], team)]
        c[0] += st == "on_time"
        c[1] += st in ("on_time", "late")
    got = {(r["stage"], r["team"]): r for r in defects.on_time_by_team(spark, folder, AS_OF).collect()}
    assert set(got) == set(counts)
    for (stage, team), (ontime, total) in counts.items():
        assert (got[(stage, team)]["ontime"], got[(stage, team)]["total"]) == (ontime, total)
    for stage in STAGES:
        teams = [v for k, v in counts.items() if k[0] == stage]
        if not teams:
            continue
        rate_sum = sum(o / t if t else 0.0 for o, t in teams)
        total = sum(t for _o, t in teams)
        rows_of_stage = [r for (s, _t), r in got.items() if s == stage]
        assert all(r["trend"] == (rate_sum >= 0.8) for r in rows_of_stage)
        expected_rate = sum(o for o, _t in teams) / total if total else None
        assert all(
            (r["overall_rate"] is None and expected_rate is None) or abs(r["overall_rate"] - expected_rate) < 1e-9
            for r in rows_of_stage
        )


def test_response_sla_matches_model(spark, case):
    folder, expected = case
    report_tickets = {r["ticket_no"] for r in rows(folder, "defect_reports") if r["ticket_no"] is not None}
    got = {r["ticket_no"]: r for r in defects.response_sla(spark, folder, AS_OF).collect()}
    assert set(got) == report_tickets
    for ticket in report_tickets:
        start, end, due, minutes, st, _open = expected[(ticket, "response")]
        g = got[ticket]
        assert (g["start_at"], g["end_at"], g["due_at"], g["status"]) == (start, end, due, st), ticket
        assert (g["work_minutes"] is None and minutes is None) or abs(g["work_minutes"] - minutes) < 1e-6


def test_stage_minutes_percentiles_within_rank_tolerance(spark, case):
    folder, expected = case
    got = {r["stage"]: r for r in defects.stage_minutes_percentiles(spark, folder).collect()}
    for stage in STAGES:
        values = sorted(v[3] for (_t, s), v in expected.items() if s == stage and v[3] is not None)
        if not values:
            assert stage not in got
            continue
        n = len(values)
        row = got[stage]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo_rank = max(0, int(q * n - 0.01 * n) - 1)
            hi_rank = min(n - 1, int(q * n + 0.01 * n) + 1)
            assert values[lo_rank] <= row[col] <= values[hi_rank], (stage, col)
