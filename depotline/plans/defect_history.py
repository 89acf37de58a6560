"""How defects develop over time: the backlog of each handling stage by day, and repairs that did not hold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_present, split_levels
from ..functions.time import DEFAULT_AS_OF, date_lit, micros_since_epoch
from ..operators.worktime import DAY_US, WorkCalendar
from ..sources.tables import Tables
from .defects import STAGES, DefectInputs, stage_rows, ticket_frame, with_sla

#: What makes two tickets the same defect.
ALIKE = ("project", "component", "cause_l1", "cause_l2")


def backlog_by_day(stages: DataFrame, as_of: datetime) -> DataFrame:
    """Per stage and day: tickets that started and finished, and those still open and overdue at the day's end.

    A stage that started but has no end counts only while its document shows the stage as open. Each ticket
    changes the counts on four days at most: when it starts, falls due and ends. So the tickets are reduced
    to one row a day, and running totals over those rows give the levels. Days without a change repeat the
    levels of the day before.
    """
    start, due, end = (F.to_date(name) for name in ("start_at", "due_at", "end_at"))

    def change(day: Column, **by: int) -> Column:
        counts = (F.lit(by.get(name, 0)).cast("long").alias(name) for name in ("started", "finished", "still_open", "overdue"))
        return F.struct(day.alias("day"), *counts)

    late = end.isNull() | (end > due)
    changes = F.array(
        change(start, started=1, still_open=1), change(end, finished=1, still_open=-1),
        change(F.when(late, due), overdue=1), change(F.when(late, end), overdue=-1),
    )
    counted = stages.where("start_at IS NOT NULL AND (end_at >= start_at OR (end_at IS NULL AND is_open))")
    changed = counted.select("stage", F.inline(changes)).where(F.col("day") <= date_lit(as_of))
    names = [stage.name for stage in STAGES]
    days = changed.groupBy("day").pivot("stage", names).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("started", "finished", "still_open", "overdue"))
    ).na.fill(0)
    # One row a day at most, so ordering them all in one window is cheap.
    order = Window.orderBy("day")
    levels = [
        F.struct(
            F.lit(name).alias("stage"), F.col(f"{name}_started").alias("started"), F.col(f"{name}_finished").alias("finished"),
            F.sum(f"{name}_still_open").over(order).alias("still_open"), F.sum(f"{name}_overdue").over(order).alias("overdue"),
        )
        for name in names
    ]
    last = F.coalesce(F.date_sub(F.lead("day").over(order), 1), date_lit(as_of))
    spans = days.select(F.col("day").alias("since"), last.alias("last"), F.array(*levels).alias("levels"))
    daily = spans.select("since", F.explode(F.sequence("since", "last")).alias("day"), "levels").select("since", "day", F.inline("levels"))
    on_the_day = lambda name: F.when(F.col("day") == F.col("since"), F.col(name)).otherwise(0).alias(name)
    return daily.select("stage", "day", on_the_day("started"), on_the_day("finished"), "still_open", "overdue")


def defect_backlog_history(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The backlog of each handling stage, day by day from the first ticket to ``as_of``."""
    inputs = DefectInputs.read(spark, base)
    return backlog_by_day(with_sla(stage_rows(ticket_frame(inputs)), WorkCalendar(spark, inputs.overrides), as_of), as_of)


def described_tickets(reports: DataFrame, treatments: DataFrame) -> DataFrame:
    """Tickets with a report and a treatment, the largest id of each, that tell what was wrong and where."""
    report = F.struct("created_at", F.coalesce("project_short", "project").alias("project"))
    component = F.coalesce("component", "inherited_component").alias("component")
    level1, level2 = split_levels("cause")
    treatment = F.struct(component, level1.alias("cause_l1"), level2.alias("cause_l2"), F.col("audited_at").alias("repaired_at"))
    newest = lambda rows, document: rows.groupBy("ticket_no").agg(F.max_by(document, "id").alias("document")).select("ticket_no", "document.*")
    tickets = newest(reports, report).join(newest(treatments, treatment), "ticket_no")
    return tickets.where(is_present("project") & is_present("component") & is_present("cause_l1"))


def recurrences(tickets: DataFrame, days: int) -> DataFrame:
    """For each repaired ticket, the like ones reported within ``days`` after its repair, and the first of them.

    Time is cut into periods of ``days``, so the time after a repair is the rest of its own period and the
    start of the next. Each repair asks both periods, and running counts over the reports of a period answer,
    without pairing tickets. A defect that is reported all the time is spread over its periods.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    until = F.timestamp_add("DAY", F.lit(days), F.col("repaired_at"))
    reported = F.struct(F.col("created_at").alias("at"), "ticket_no")
    rows = tickets.select(
        *ALIKE, "ticket_no", "repaired_at", "created_at",
        F.inline(F.array(
            F.struct(F.col("created_at").alias("at"), F.lit(0).alias("asks"), reported.alias("reported")),
            F.struct(F.col("repaired_at").alias("at"), F.lit(1).alias("asks"), F.lit(None).alias("reported")),
            F.struct(until.alias("at"), F.lit(2).alias("asks"), F.lit(None).alias("reported")),
        )),
    ).where("at IS NOT NULL")
    rows = rows.withColumn("period", F.floor(micros_since_epoch(F.col("at")) / F.lit(days * DAY_US)))
    period = Window.partitionBy(*ALIKE, "period")
    # A report at the very moment of a question comes before it: too early after the repair, in time at the end.
    order = period.orderBy("at", F.col("asks") > 0, "ticket_no")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = lambda n: F.expr(
        f"lead(reported, {n}) IGNORE NULLS OVER (PARTITION BY {', '.join(ALIKE)}, period ORDER BY at, asks > 0, ticket_no)"
    )
    answered = rows.withColumns({
        "before": F.count("reported").over(so_far), "total": F.count("reported").over(period),
        # Two of them, as the first may be the repaired ticket itself.
        "next": F.array(ahead(1), ahead(2)),
        "first": F.array(*(F.nth_value("reported", n, ignoreNulls=True).over(so_far) for n in (1, 2))),
    }).where("asks > 0")
    rest = F.col("asks") == 1
    found = answered.groupBy("ticket_no", *ALIKE, "repaired_at", "created_at").agg(
        F.sum(F.when(rest, F.col("total") - F.col("before")).otherwise(F.col("before"))).alias("n"),
        F.flatten(F.collect_list(F.when(rest, F.col("next")).otherwise(F.col("first")))).alias("nearest"),
    )
    itself = (F.col("created_at") > F.col("repaired_at")) & (F.col("created_at") <= until)
    found = found.withColumn("next", F.array_min(F.filter("nearest", lambda one: one["ticket_no"] != F.col("ticket_no"))))
    return found.select(
        "ticket_no", *ALIKE, "repaired_at", (F.col("n") - itself.cast("long")).alias("n_again"),
        F.col("next.ticket_no").alias("next_ticket_no"), F.col("next.at").alias("next_at"),
    )


def defect_recurrence(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Repairs after which the same defect was reported again on the same project within ``days``."""
    t = Tables(spark, base)
    return recurrences(described_tickets(t.defect_reports, t.defect_treatments), days)
