"""Waits between workflow steps: odd rows, and how often log rows are moved."""

from datetime import datetime

from depotline.operators.worktime import WorkCalendar
from depotline.plans.workflow_reports import step_times
from depotline.sources.tables import SCHEMAS


def _step_times(spark, log):
    instances = [(1, 10, "T1", "orders", None, "running", None, None), (2, 10, "T1", "claims", None, "finished", None, None)]
    calendar = WorkCalendar(spark, spark.createDataFrame([], SCHEMAS["holiday_overrides"]))
    return step_times(spark.createDataFrame(log, SCHEMAS["flow_log"]), spark.createDataFrame(instances, SCHEMAS["flow_instances"]), calendar)


def test_step_times_of_odd_rows(spark):
    monday, tuesday = (lambda h, m=0, d=d: datetime(2024, 1, d, h, m) for d in (8, 9))
    log = [
        (1, 10, monday(9), "a", "submit", "E1"),
        (2, 10, monday(10), "b", "Reject", "E1"),
        (2, 10, monday(10), "b", "Reject", "E1"),  # a copy
        (3, 10, tuesday(9), "b", None, "E1"),
        (4, 10, tuesday(9), "b", "Consent", "E2"),  # waits from the same moment
        (5, 10, None, "b", "submit", "E1"),
        (6, None, monday(9), "a", "submit", "E1"),
        (7, None, tuesday(9), "a", "submit", "E1"),
        (8, 99, monday(9), "c", "submit", "E1"),  # an unknown instance
        (9, 99, monday(9, 30), "c", "submit", "E1"),
    ]
    assert {tuple(row) for row in _step_times(spark, log).collect()} == {
        ("claims", "a", 1, 0, None, None), ("claims", "b", 4, 1, 280.0, 390.0), (None, "a", 2, 0, None, None), (None, "c", 2, 0, 30.0, 30.0),
    }
    assert _step_times(spark, []).count() == 0


def test_log_rows_are_moved_by_id_and_by_day_only(spark):
    plan = _step_times(spark, [])._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "partitioning(day#" not in line]  # not the calendar's
    # Besides the log: each instance's days (when summed up, to their instance and back), the instances, and the result.
    assert len(moved) == 7, plan
