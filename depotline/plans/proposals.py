"""Improvement-proposal targets: attainment per team, rolled up to departments, published.

Teams are matched by name alone, so a team name used in two departments gets the same count in
both; counts of teams without a target are dropped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import DEFAULT_AS_OF, month_start, ts_lit
from ..operators.people import person_dimension
from ..operators.summaries import nest_children
from ..sources.files import team_targets_csv
from ..sources.tables import Tables

DEFAULT_DIVISION = "Assembly Division"


def attainment_rate(done: Column, target: Column) -> Column:
    """100 * done / target, or 100 when the target is 0; not capped."""
    return F.when(target == 0, F.lit(100.0)).otherwise(
        F.try_divide(done.cast("double") * F.lit(100.0), target.cast("double"))
    )


def team_attainment(
    proposals: DataFrame, staff: DataFrame, targets: DataFrame, as_of: datetime, division: str
) -> DataFrame:
    """Per target row: proposals this month by the team's first proposers, gap and rate."""
    people = person_dimension(staff).select(F.col("employee_no").alias("_no"), F.col("team").alias("_team"))
    month = proposals.where(
        (F.col("division") == F.lit(division)) & (F.col("submitted_at") >= ts_lit(month_start(as_of)))
    )
    done = (
        month.join(people, month["proposer_no"] == people["_no"], "inner")
        .where(F.col("_team").isNotNull())
        .groupBy("_team")
        .agg(F.count(F.lit(1)).alias("_done"))
    )
    j = targets.join(done, targets["team"] == done["_team"], "left")
    d = F.coalesce(F.col("_done"), F.lit(0)).cast("long")
    return j.select(
        "department",
        "team",
        F.col("target").cast("long").alias("target"),
        d.alias("done"),
        (F.col("target") - d).cast("long").alias("gap"),
        attainment_rate(d, F.col("target")).alias("rate"),
    )


def department_rollup(teams: DataFrame) -> DataFrame:
    """Sums per department with the rate recomputed from the sums; no grand total."""
    agg = teams.groupBy("department").agg(
        F.sum("target").cast("long").alias("target"), F.sum("done").cast("long").alias("done")
    )
    return agg.select(
        "department",
        "target",
        "done",
        (F.col("target") - F.col("done")).alias("gap"),
        attainment_rate(F.col("done"), F.col("target")).alias("rate"),
    )


def _inputs(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t.proposals, t.staff, t.team_targets


def target_attainment(
    spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, division: str = DEFAULT_DIVISION
) -> DataFrame:
    """Per team target: this month's proposals by the team's first proposers, gap and rate."""
    return team_attainment(*_inputs(spark, base), as_of, division)


def attainment_by_target_file(
    spark: SparkSession, base: str, path: str, as_of: datetime = DEFAULT_AS_OF, division: str = DEFAULT_DIVISION
) -> DataFrame:
    """As :func:`target_attainment`, against the targets in a CSV file, so that new ones can be tried out first."""
    t = Tables(spark, base)
    return team_attainment(t.proposals, t.staff, team_targets_csv(spark, path), as_of, division)


def attainment_rollup(
    spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, division: str = DEFAULT_DIVISION
) -> DataFrame:
    """Team attainment rolled up to departments."""
    return department_rollup(team_attainment(*_inputs(spark, base), as_of, division))


def scorecard(teams: DataFrame) -> DataFrame:
    """One document per department: totals and its teams nested in ascending team order."""
    nested = nest_children(teams, ["department"], ["team", "target", "done", "gap", "rate"])
    return department_rollup(teams).join(nested, "department", "left")


def improvement_scorecard(
    spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, division: str = DEFAULT_DIVISION
) -> DataFrame:
    """The published improvement scorecard, written as a collection that is swapped in whole."""
    from ..sources.publish import publish_documents
    from ..sources.store import Warehouse

    card = scorecard(team_attainment(*_inputs(spark, base), as_of, division))
    warehouse = Warehouse(spark)
    publish_documents(warehouse, card, "improvement_scorecard")
    warehouse.stamp_freshness("improvement_scorecard")
    return warehouse.read("pub", "improvement_scorecard")
