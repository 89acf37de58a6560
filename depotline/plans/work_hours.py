"""Work-hour reporting beyond the per-worker months: changes between source extracts and team totals.

The work-report source is re-extracted whole every day. Comparing successive extracts per worker
and month shows hours that were booked late, corrected or withdrawn after the fact; the team view
attaches each worker's organisation from the person dimension.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_code
from ..functions.time import DEFAULT_AS_OF
from ..operators.people import lookup_roles, person_dimension
from ..sources.tables import Tables
from .replication import snap_numbers, work_report_extract

LEGACY_CODE_LENGTH = 5
LEGACY_CODE_PREFIX = "E0"


def _month(ts: str) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


def hours_between_snapshots(snaps: DataFrame, snap_nos: list[int]) -> DataFrame:
    """Per pair of successive snapshots, worker and month: hours and lines before and after.

    Each source row is counted twice, once as the "after" side of the pair ending at its
    snapshot and once as the "before" side of the pair starting there; one aggregation keyed by
    ``(to_snap, worker, month)`` then sums both sides, so there is a single shuffle with
    map-side partial sums and no join. Repeated rows count each time, as in the source. Only
    groups whose hours or line count differ are returned.
    """
    nos = sorted(snap_nos)
    if len(nos) < 2:
        raise ValueError("need at least two snapshots to compare")
    next_of = {a: b for a, b in zip(nos, nos[1:])}
    # snapshot number -> the next one; a handful of entries, one per snapshot
    next_map = F.create_map(*[F.lit(x) for kv in next_of.items() for x in kv])
    zero = F.lit(0).cast("decimal(10,2)")
    hours = F.coalesce(F.col("hours"), zero)
    sides = F.array(
        F.struct(F.col("snap_no").alias("to_snap"), zero.alias("hb"), hours.alias("ha"),
                 F.lit(0).alias("nb"), F.lit(1).alias("na")),
        F.struct(F.element_at(next_map, F.col("snap_no")).alias("to_snap"), hours.alias("hb"), zero.alias("ha"),
                 F.lit(1).alias("nb"), F.lit(0).alias("na")),
    )
    rows = snaps.where(F.col("snap_no").isin(*nos)).select(
        normalize_code("worker", LEGACY_CODE_LENGTH, LEGACY_CODE_PREFIX).alias("worker"),
        _month("worked_at").alias("month"),
        F.inline(sides),
    ).where(F.col("to_snap").isNotNull() & (F.col("to_snap") != F.lit(nos[0])))
    agg = rows.groupBy("to_snap", "worker", "month").agg(
        F.sum("hb").alias("hb"), F.sum("ha").alias("ha"), F.sum("nb").alias("nb"), F.sum("na").alias("na")
    )
    prev_of = {b: a for a, b in next_of.items()}
    prev_map = F.create_map(*[F.lit(x) for kv in prev_of.items() for x in kv])
    return agg.where((F.col("hb") != F.col("ha")) | (F.col("nb") != F.col("na"))).select(
        F.element_at(prev_map, F.col("to_snap")).cast("int").alias("from_snap"),
        F.col("to_snap").cast("int").alias("to_snap"),
        "worker",
        "month",
        F.col("hb").cast("decimal(20,2)").alias("hours_before"),
        F.col("ha").cast("decimal(20,2)").alias("hours_after"),
        (F.col("ha") - F.col("hb")).cast("decimal(20,2)").alias("hours_change"),
        F.col("nb").cast("long").alias("lines_before"),
        F.col("na").cast("long").alias("lines_after"),
    )


def work_report_history_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per worker and month, hours added or removed between each pair of successive extracts."""
    snaps = Tables(spark, base).work_report_snaps
    return hours_between_snapshots(snaps, snap_numbers(snaps))


def team_monthly_work_hours(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly hours per level-two unit and team over the extracted 24-month window.

    Workers are looked up in the person dimension by their normalised employee number; workers
    it does not know (and NULL workers) stay in the totals with NULL unit and team.
    """
    t = Tables(spark, base)
    rows = work_report_extract(t.work_report_snaps, as_of)
    people = person_dimension(t.staff)
    rows = lookup_roles(rows, people, {"worker": "worker"}, {"org_l2": "unit", "team": "team"})
    return rows.groupBy(
        F.col("worker_unit").alias("unit"), F.col("worker_team").alias("team"), _month("worked_at").alias("month")
    ).agg(
        F.count_distinct("worker").alias("workers"),
        F.sum("hours").cast("decimal(20,2)").alias("hours"),
        F.coalesce(F.sum("extra_hours"), F.lit(0)).cast("decimal(20,2)").alias("extra_hours"),
        F.count(F.lit(1)).alias("n_lines"),
    )
