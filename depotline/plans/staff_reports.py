"""What staff do, per person or unit: overtime, gaps in reporting, taking part in proposals, and a monthly scorecard.

Employee codes come from several systems, some of which still use five characters; they are normalised
on every side, the person dimension's included, before anything is matched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_flag, normalize_code, split_tags, surrogate_key
from ..functions.time import DEFAULT_AS_OF, add_months, date_lit, month_start, since
from ..operators.enrich import Lookup, lookup_chain, sql_transform, union_dimensions
from ..operators.people import PERSON_COLUMNS, person_dimension
from ..operators.worktime import WorkCalendar
from ..sources.tables import Tables
from .defects import DefectInputs, sla_stages
from .extracts import overrides_replica
from .replication import work_report_extract
from .work_hours import LEGACY_CODE_LENGTH, LEGACY_CODE_PREFIX

DAY_HOURS = "7.5"


def employee_code(c: str | Column) -> Column:
    return normalize_code(c, LEGACY_CODE_LENGTH, LEGACY_CODE_PREFIX)


def people_by_code(staff: DataFrame, columns: tuple[str, ...] = PERSON_COLUMNS) -> DataFrame:
    """The person dimension over normalised codes: one row for all assignments under either form of a code."""
    return person_dimension(staff.withColumn("employee_no", employee_code("employee_no")), columns)


def reported_hours() -> Column:
    return F.col("hours") + F.coalesce("extra_hours", F.lit(0).cast("decimal(10,2)"))


def overtime_days(reports: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Days on which a worker reported more than the working time of that day; on rest days every hour counts."""
    days = reports.groupBy("worker", F.to_date("worked_at").alias("day")).agg(F.sum(reported_hours()).cast("decimal(20,2)").alias("hours"))
    days = calendar.with_workday(days, "day", "is_workday")
    allowed = F.when(F.col("is_workday"), F.lit(DAY_HOURS)).otherwise("0").cast("decimal(3,1)")
    key = surrogate_key("worker", F.date_format("day", "yyyyMMdd"), sep="-").alias("day_key")
    over = days.select(key, "worker", "day", "is_workday", "hours", (F.col("hours") - allowed).cast("decimal(20,2)").alias("overtime_hours"))
    return over.where("overtime_hours > 0")


def worker_day_overtime(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Overtime per worker and day over the last 24 months of work reports."""
    t = Tables(spark, base)
    return overtime_days(work_report_extract(t.work_report_snaps, as_of), WorkCalendar(spark, t.holiday_overrides))


EXCEPTION_USE = """
    WITH days AS (
        SELECT to_date(worked_at) AS day, count(DISTINCT worker) AS n_workers, sum(hours + coalesce(extra_hours, 0)) AS hours
        FROM {reports} GROUP BY to_date(worked_at)
    )
    SELECT id, day, kind, swapped_with, coalesce(n_workers, 0) AS n_workers, CAST(coalesce(days.hours, 0) AS decimal(20, 2)) AS hours
    FROM {exceptions} LEFT JOIN days USING (day)
    WHERE day > :since
"""


def calendar_exceptions(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How the calendar's exceptions of the last 24 months were used: who reported hours on each, and how many.

    Work on a day off has to be paid as overtime, and a make-up day without hours was not made up. There is
    one row per override, so a day with two of them is there twice.
    """
    t = Tables(spark, base)
    kind = decode_flag("is_rest", True, False, "day off", "working day")
    return sql_transform(
        spark, EXCEPTION_USE, {"since": add_months(as_of, -24).date()},
        reports=work_report_extract(t.work_report_snaps, as_of),
        exceptions=overrides_replica(t.holiday_overrides).withColumn("kind", kind),
    )


def reporting_gaps(reports: DataFrame, staff: DataFrame, calendar: WorkCalendar, as_of: datetime, min_days: int) -> DataFrame:
    """Runs of at least ``min_days`` worked days without a report, after a worker's first one and before ``as_of``.

    Worked days are numbered, so rest days don't count and a gap is a step between the numbers of successive
    reports. A worker's days fit in one row, as the extract covers two years. Nothing is expected of
    those who have left.
    """
    days = reports.select("worker", F.to_date("worked_at").alias("day")).distinct()
    days = calendar.with_workday(days, "day", "worked", "number")
    workers = days.groupBy("worker").agg(
        F.min(F.col("number") + F.col("worked").cast("int")).alias("first"), F.collect_set(F.when(F.col("worked"), F.col("number"))).alias("reported")
    )
    left = people_by_code(staff, ("left_on",)).select(F.col("employee_no").alias("worker"), F.date_add("left_on", 1).alias("gone"))
    workers = workers.join(left, "worker", "left").withColumn("until", F.least(date_lit(as_of), "gone"))
    workers = calendar.with_workday(workers, "until", "worked", "stop").where("stop > first")
    reported = F.filter("reported", lambda number: number < F.col("stop"))
    bounds = F.array_sort(F.array_union(reported, F.array(F.col("first") - 1, F.col("stop"))))
    steps = F.transform(F.col("bounds"), lambda number, i: F.struct((number + 1).alias("start"), F.get("bounds", i + 1).alias("end")))
    gaps = workers.withColumn("bounds", bounds).select("worker", "stop", F.inline(steps)).withColumns({
        "n_days": F.col("end") - F.col("start"), "last": F.col("end") - 1, "is_open": F.col("end") == F.col("stop"),
    })
    gaps = gaps.where(F.col("n_days") >= max(min_days, 1))
    gaps = calendar.with_worked_day(calendar.with_worked_day(gaps, "start", "from_day"), "last", "to_day")
    return gaps.select("worker", "from_day", "to_day", "n_days", "is_open")


def work_report_gaps(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, min_days: int = 5) -> DataFrame:
    """Periods in which a worker who reports hours stopped doing so."""
    t = Tables(spark, base)
    calendar = WorkCalendar(spark, t.holiday_overrides)
    return reporting_gaps(work_report_extract(t.work_report_snaps, as_of), t.staff, calendar, as_of, min_days)


def participation(proposals: DataFrame, staff: DataFrame) -> DataFrame:
    """Per unit its people, those named on a proposal, and the proposals that name any of them.

    People and the proposals that name them are stacked, so that one aggregation counts both sides: a
    person without a proposal still counts as one of the unit.
    """
    people = people_by_code(staff).select(F.col("employee_no").alias("person"), "org_l1", "org_l2")
    named = F.concat(F.array("proposer_no"), split_tags("co_proposers"))
    names = proposals.select(F.col("id").alias("proposal"), F.explode(F.array_distinct(F.transform(named, employee_code))).alias("person"))
    rows = union_dimensions(people, names.join(people, "person"))
    per_unit = rows.groupBy("org_l1", "org_l2").agg(
        F.count_distinct("person").alias("headcount"),
        F.count_distinct(F.when(F.col("proposal").isNotNull(), F.col("person"))).alias("participants"),
        F.count_distinct("proposal").alias("n_proposals"),
    )
    return per_unit.withColumn("rate", F.lit(100.0) * F.col("participants") / F.col("headcount"))


def proposal_participation(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How many people of each unit took part in this month's proposals, co-proposers included."""
    t = Tables(spark, base)
    return participation(t.proposals.where(since(F.col("submitted_at"), month_start(as_of))), t.staff)


def staff_month_scorecard(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per person and month: hours, workflow operations, proposals, and handling stages decided and on time.

    The sources are stacked with one column for each figure and added up once, so a person or month that
    only one source knows is there without a chain of outer joins.
    """
    t = Tables(spark, base)

    def facts(rows: DataFrame, code: str, at: str, **figures: Column) -> DataFrame:
        month = F.trunc(F.to_date(at), "month").alias("month")
        return rows.where(F.col(code).isNotNull() & F.col(at).isNotNull()).select(
            employee_code(code).alias("employee_no"), month, *(figure.alias(name) for name, figure in figures.items())
        )

    one = F.lit(1).cast("long")
    decided = sla_stages(DefectInputs.read(spark, base), as_of).where(F.col("status").isin("on_time", "late"))
    rows = union_dimensions(
        facts(work_report_extract(t.work_report_snaps, as_of), "worker", "worked_at", hours=reported_hours()),
        facts(t.flow_log.select("id", "operator_no", "ts").dropDuplicates(["id"]), "operator_no", "ts", operations=one),
        facts(t.proposals, "proposer_no", "submitted_at", proposals=one),
        facts(decided, "owner_no", "start_at", stages_decided=one, stages_on_time=(F.col("status") == "on_time").cast("long")),
    )
    figures = {name: "decimal(20,2)" if name == "hours" else "long" for name in rows.columns[2:]}
    totals = [F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in figures.items()]
    people = {"name": "name", "org_l2": "org_l2", "team": "team"}
    scored = lookup_chain(rows.groupBy("employee_no", "month").agg(*totals), [Lookup(people_by_code(t.staff), "employee_no", "employee_no", people)])
    return scored.select("employee_no", "month", *people, *figures)
