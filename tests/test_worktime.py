"""Working calendar, deadlines and elapsed working time against hand-checked cases and a
minute-by-minute brute-force model."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from depotline.functions.time import ts_lit
from depotline.operators.worktime import WorkCalendar, sla_status, work_calendar

# January 2024: Wednesday the 10th is a holiday, Saturday the 13th a make-up workday.
HOLIDAY, MAKE_UP = date(2024, 1, 10), date(2024, 1, 13)


@pytest.fixture(scope="module")
def overrides(spark):
    return spark.createDataFrame(
        [(1, HOLIDAY, True), (2, MAKE_UP, False), (3, HOLIDAY, True), (4, date(2024, 1, 20), None)],
        "id long, day date, is_rest boolean",
    )


@pytest.fixture(scope="module")
def calendar(spark, overrides):
    return WorkCalendar(spark, overrides, date(2023, 12, 1), date(2024, 3, 31))


def ts(text):
    return datetime.fromisoformat(text)


DEADLINES = [
    ("2024-01-02 09:00:00", "2024-01-02 11:00:00"),
    ("2024-01-02 10:00:00", "2024-01-02 12:00:00"),
    ("2024-01-02 11:00:00", "2024-01-02 14:30:00"),
    ("2024-01-02 12:30:00", "2024-01-02 15:30:00"),
    ("2024-01-02 15:30:00", "2024-01-02 17:30:00"),
    ("2024-01-02 17:00:00", "2024-01-03 10:00:00"),
    ("2024-01-02 18:00:00", "2024-01-03 10:30:00"),
    ("2024-01-05 16:30:00", "2024-01-08 09:30:00"),
    ("2024-01-06 10:00:00", "2024-01-08 10:30:00"),
    ("2024-01-09 17:00:00", "2024-01-11 10:00:00"),
    ("2024-01-12 17:00:00", "2024-01-13 10:00:00"),
    ("2024-01-10 09:00:00", "2024-01-11 10:30:00"),
    ("2024-01-02 07:00:45", "2024-01-02 10:30:00"),
]

MINUTES = [
    ("2024-01-02 09:00:00", "2024-01-02 09:00:00", 0.0),
    ("2024-01-02 11:00:00", "2024-01-02 14:00:00", 90.0),
    ("2024-01-02 12:10:00", "2024-01-02 13:20:00", 0.0),
    ("2024-01-02 07:00:00", "2024-01-02 19:00:00", 450.0),
    ("2024-01-02 10:00:00", "2024-01-02 13:00:00", 120.0),
    ("2024-01-05 17:00:00", "2024-01-08 09:00:00", 60.0),
    ("2024-01-09 17:00:00", "2024-01-11 09:00:00", 60.0),
    ("2024-01-12 17:00:00", "2024-01-15 09:00:00", 510.0),
    ("2024-01-03 09:00:00", "2024-01-02 09:00:00", None),
    (None, "2024-01-02 09:00:00", None),
]


def test_calendar_rules(spark, overrides):
    cal = {r.day: r for r in work_calendar(spark, overrides, date(2024, 1, 1), date(2024, 1, 31)).collect()}
    assert not cal[HOLIDAY].is_workday and cal[HOLIDAY].work_minutes == 0
    assert cal[MAKE_UP].is_workday and cal[MAKE_UP].work_minutes == 450
    assert not cal[date(2024, 1, 20)].is_workday  # NULL flag ignored: a plain Saturday
    assert cal[date(2024, 1, 1)].cum_minutes == 0
    assert cal[date(2024, 1, 3)].cum_minutes == cal[date(2024, 1, 2)].cum_minutes + 450


def test_conflicting_overrides_rest_wins(spark):
    ov = spark.createDataFrame([(1, date(2024, 1, 6), True), (2, date(2024, 1, 6), False)], "id long, day date, is_rest boolean")
    row = work_calendar(spark, ov, date(2024, 1, 6), date(2024, 1, 6)).first()
    assert row.is_workday is False


def test_deadlines(spark, calendar):
    df = spark.createDataFrame([(ts(s), ts(e)) for s, e in DEADLINES], "s timestamp_ntz, expected timestamp_ntz")
    rows = calendar.with_deadline(df, "s", 120, "due").collect()
    assert [(r.s, r.due) for r in rows if r.due != r.expected] == []


def test_deadline_zero_and_null(spark, calendar):
    df = spark.createDataFrame([(ts("2024-01-06 10:00:00"),), (None,)], "s timestamp_ntz")
    rows = calendar.with_deadline(df, "s", 0, "due").collect()
    assert {(r.s, r.due) for r in rows} == {(ts("2024-01-06 10:00:00"), ts("2024-01-06 10:00:00")), (None, None)}


def test_minutes_between(spark, calendar):
    data = [(ts(s) if s else None, ts(e), m) for s, e, m in MINUTES]
    df = spark.createDataFrame(data, "s timestamp_ntz, e timestamp_ntz, expected double")
    rows = calendar.with_minutes_between(df, "s", "e", "m").collect()
    assert [(r.s, r.e, r.m) for r in rows if r.m != r.expected] == []


def _brute_worked(day):
    if day == HOLIDAY:
        return False
    if day == MAKE_UP:
        return True
    return day.weekday() < 5


def _brute_minute_is_work(t):
    if not _brute_worked(t.date()):
        return False
    m = t.hour * 60 + t.minute
    return 510 <= m < 720 or 810 <= m < 1050


def _brute_between(a, b):
    n, t = 0, a
    while t < b:
        n += _brute_minute_is_work(t)
        t += timedelta(minutes=1)
    return float(n)


def _brute_deadline(a, budget):
    t, left = a, budget
    if left == 0:
        return a
    while True:
        if _brute_minute_is_work(t):
            left -= 1
            if left == 0:
                return t + timedelta(minutes=1)
        t += timedelta(minutes=1)


def test_against_brute_force(spark, calendar):
    rng = random.Random(7)
    base = datetime(2024, 1, 1)
    cases = []
    for _ in range(150):
        a = base + timedelta(minutes=rng.randrange(0, 60 * 24 * 40))
        b = a + timedelta(minutes=rng.randrange(0, 60 * 24 * 6))
        budget = rng.choice([0, 1, 30, 120, 210, 450, 451, 900])
        cases.append((a, b, budget))
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)], "i int, a timestamp_ntz, b timestamp_ntz")
    got = {r.i: r.m for r in calendar.with_minutes_between(df, "a", "b", "m").collect()}
    for i, (a, b, _) in enumerate(cases):
        assert got[i] == _brute_between(a, b), (a, b)
    for budget in sorted({c[2] for c in cases}):
        sub = [(i, a) for i, (a, _, bud) in enumerate(cases) if bud == budget]
        bdf = spark.createDataFrame(sub, "i int, a timestamp_ntz")
        due = {r.i: r.due for r in calendar.with_deadline(bdf, "a", budget, "due").collect()}
        for i, a in sub:
            assert due[i] == _brute_deadline(a, budget), (a, budget)


def test_law_minutes_to_deadline_equal_budget(spark, calendar):
    rng = random.Random(11)
    starts = [datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(0, 86400 * 40)) for _ in range(100)]
    df = spark.createDataFrame([(s,) for s in starts], "s timestamp_ntz")
    out = calendar.with_deadline(df, "s", 200, "due")
    out = calendar.with_minutes_between(out, "s", "due", "m").collect()
    assert all(abs(r.m - 200.0) < 1e-9 for r in out)


def test_sla_status(spark):
    df = spark.createDataFrame(
        [
            (ts("2024-01-02 12:00:00"), ts("2024-01-02 12:00:00"), ts("2024-01-02 12:00:00"), "on_time"),
            (ts("2024-01-02 12:00:00"), ts("2024-01-02 13:00:00"), ts("2024-01-02 12:00:00"), "late"),
            (ts("2024-01-02 12:00:00"), None, ts("2024-01-02 12:00:00"), "pending"),
            (ts("2024-01-02 12:00:00"), None, ts("2024-01-02 12:00:01"), "late"),
            (None, ts("2024-01-02 12:00:00"), ts("2024-01-02 12:00:00"), None),
        ],
        "due timestamp_ntz, actual timestamp_ntz, as_of timestamp_ntz, expected string",
    )
    rows = df.select(sla_status(F.col("due"), F.col("actual"), F.col("as_of")).alias("s"), "expected").collect()
    assert [(r.s, r.expected) for r in rows if r.s != r.expected] == []


def test_plan_has_no_python_and_no_nested_loop(spark, calendar):
    df = spark.createDataFrame([(ts("2024-01-02 09:00:00"), ts("2024-01-03 09:00:00"))], "s timestamp_ntz, e timestamp_ntz")
    out = calendar.with_minutes_between(calendar.with_deadline(df, "s", 120, "due"), "s", "e", "m")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert ts_lit("2024-01-01 00:00:00") is not None


def test_dates_far_from_any_override(spark, overrides):
    """Deadlines and minutes in 1850, 2300 and across the overrides, against counting day by day."""
    calendar = WorkCalendar(spark, overrides)
    assert (calendar.start, calendar.end) == (HOLIDAY, MAKE_UP)
    worked = lambda day: day == MAKE_UP or day.weekday() < 5 and day != HOLIDAY
    rng = random.Random(4)
    firsts = [datetime(1850, 3, 1), datetime(2023, 12, 1), datetime(2024, 1, 5), datetime(2300, 2, 20)]
    cases, expected = [], {}
    for first in firsts:
        for _ in range(40):
            start = first + timedelta(minutes=rng.randrange(30 * 1440))
            end = start + timedelta(minutes=rng.randrange(30 * 1440))
            minutes, due, at = 0, None, start
            while at < end or due is None:
                tod = at.hour * 60 + at.minute
                if worked(at.date()) and (510 <= tod < 720 or 810 <= tod < 1050):
                    minutes += at < end
                    expected["run"] = expected.get("run", 0) + 1
                    if expected["run"] == 900 and due is None:
                        due = at + timedelta(minutes=1)
                at += timedelta(minutes=1)
            expected.pop("run", None)
            cases.append((start, end))
            expected[start, end] = (float(minutes), due)
    df = spark.createDataFrame(cases, "s timestamp_ntz, e timestamp_ntz")
    rows = calendar.with_minutes_between(calendar.with_deadline(df, "s", 900, "due"), "s", "e", "minutes").collect()
    assert [(r.s, r.e) for r in rows if (r.minutes, r.due) != expected[r.s, r.e]] == []


def test_calendar_without_overrides(spark, overrides):
    calendar = WorkCalendar(spark, overrides.where("false"))
    df = spark.createDataFrame([(ts("2024-01-09 17:00:00"),)], "s timestamp_ntz")
    assert calendar.with_deadline(df, "s", 60, "due").first().due == ts("2024-01-10 09:00:00")
