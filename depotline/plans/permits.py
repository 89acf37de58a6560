"""Contractor work-permit dashboard: flow graph, cards, trends, breakdowns, trees, detail, roster.

"This month" means a planned start on or after the first of ``as_of``'s month, with no upper
bound, so plans after ``as_of`` count. "On site" means a work status of entered, working,
temporarily out or work finished.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_codes, is_present
from ..functions.time import DEFAULT_AS_OF, month_start, ts_lit
from ..operators.people import person_dimension
from ..operators.summaries import (
    breakdowns,
    count_cards,
    day_periods,
    level_counts,
    month_periods,
    period_change,
    period_counts,
    tag_counts,
)
from ..sources.tables import Tables
from .defects import json_documents

# Permit document status codes and labels; every other value, NULL included, is 'unknown'.
PERMIT_STATUS = {"A": "draft", "B": "submitted", "C": "approved"}
UNKNOWN_STATUS = "unknown"
ON_SITE = ("entered", "working", "temporarily out", "work finished")
TEMPORARILY_OUT = "temporarily out"
LEFT = "left"
OUTDOORS = "outdoors"

EXTRACT_COLUMNS = (
    "id", "bill_no", "status", "work_status", "planned_start", "company", "location", "work_type", "content",
    "project", "vehicle", "bay", "basis", "hazards", "contact_no", "applicant", "phone", "headcount",
    "submitted_at", "modified_at",
)


def decode_permits(permits: DataFrame) -> DataFrame:
    """The replica form: ``status`` decoded from ``bill_status``, which is dropped."""
    status = decode_codes("bill_status", PERMIT_STATUS, fallback=UNKNOWN_STATUS)
    return permits.withColumn("status", status).select(*EXTRACT_COLUMNS)


def this_month(permits: DataFrame, as_of: datetime) -> DataFrame:
    return permits.where(F.col("planned_start") >= ts_lit(month_start(as_of)))


def not_draft(permits: DataFrame) -> DataFrame:
    return permits.where(F.col("bill_status").isNull() | (F.col("bill_status") != "A"))


def trend_series() -> dict:
    return {
        "on_site": F.col("work_status").isin(*ON_SITE),
        "temporarily_out": F.col("work_status") == TEMPORARILY_OUT,
        "left": F.col("work_status") == LEFT,
    }


def monthly_series(spark: SparkSession, permits: DataFrame, as_of: datetime, n: int = 12) -> DataFrame:
    periods = month_periods(month_start(as_of).date(), n)
    return period_counts(spark, permits, "planned_start", trend_series(), periods, "month")


def daily_series(spark: SparkSession, permits: DataFrame, as_of: datetime, n: int = 30) -> DataFrame:
    periods = day_periods(as_of.date(), n)
    return period_counts(spark, permits, "planned_start", trend_series(), periods, "day")


# --- jobs -------------------------------------------------------------------------------------


def permit_flow_nodes(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Nodes of the month's flow graph: distinct companies, then distinct locations (NULL kept)."""
    p = not_draft(this_month(Tables(spark, base).permits, as_of))
    companies = p.select(F.lit("company").alias("kind"), F.col("company").alias("name")).distinct()
    locations = p.select(F.lit("location").alias("kind"), F.col("location").alias("name")).distinct()
    return companies.unionByName(locations)


def permit_flow_links(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Weighted location-to-company links of the month's non-draft permits."""
    p = not_draft(this_month(Tables(spark, base).permits, as_of))
    return p.groupBy(F.col("location").alias("source"), F.col("company").alias("target")).agg(
        F.count(F.lit(1)).alias("value")
    )


def permit_cards(spark: SparkSession, base: str) -> DataFrame:
    """Approved permits on site, on site indoors, and temporarily out; permits, not people."""
    p = Tables(spark, base).permits.where(F.col("bill_status") == "C")
    on_site = F.col("work_status").isin(*ON_SITE)
    cards = [
        (1, "on_site", on_site),
        (2, "on_site_indoors", on_site & F.col("location").isNotNull() & (F.col("location") != OUTDOORS)),
        (3, "temporarily_out", F.col("work_status") == TEMPORARILY_OUT),
    ]
    return count_cards(p, cards)


def permit_monthly_trend(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Zero-filled monthly counts of the last twelve months per status series."""
    return monthly_series(spark, Tables(spark, base).permits, as_of)


def permit_daily_trend(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Zero-filled daily counts of the last thirty days per status series."""
    return daily_series(spark, Tables(spark, base).permits, as_of)


def permit_trend_labels(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest value, direction and change label of each monthly and daily series."""
    permits = Tables(spark, base).permits
    ms = month_start(as_of).date()
    prev_month = month_periods(ms, 2)[0]
    monthly = period_change(monthly_series(spark, permits, as_of), ms, prev_month).withColumn("grain", F.lit("month"))
    day = as_of.date()
    daily = period_change(daily_series(spark, permits, as_of), day, day - timedelta(days=1)).withColumn(
        "grain", F.lit("day")
    )
    cols = ["grain", "series", "cur", "prev", "trend", "label", "pct_change"]
    return monthly.select(*cols).unionByName(daily.select(*cols))


def permit_hazard_counts(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hazard tags named on this month's permits, drafts included."""
    return tag_counts(this_month(Tables(spark, base).permits, as_of), "hazards", ",")


def permit_breakdowns(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """This month's permits by the contact's level-two unit, by work basis and by location."""
    t = Tables(spark, base)
    units = person_dimension(t.staff).select(F.col("employee_no").alias("_contact"), F.col("org_l2").alias("_unit"))
    p = this_month(t.permits, as_of)
    p = p.join(units, p["contact_no"] == units["_contact"], "left")
    dims = [
        ("contact_unit", F.col("_unit"), F.col("_unit").isNotNull()),
        ("basis", F.col("basis"), is_present("basis")),
        ("location", F.col("location"), F.col("location").isNotNull()),
    ]
    return breakdowns(p, dims)


def permit_type_tree(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Two-level count tree of this month's non-draft permits: work type, then content."""
    p = not_draft(this_month(Tables(spark, base).permits, as_of))
    p = p.where(F.col("work_type").isNotNull() & is_present("content"))
    return level_counts(p, ["work_type", "content"])


def permit_project_tree(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Two-level count tree of this month's non-draft permits: project, then vehicle."""
    p = not_draft(this_month(Tables(spark, base).permits, as_of)).where(is_present("project"))
    return level_counts(p, ["project", "vehicle"])


def permit_detail(spark: SparkSession, base: str) -> DataFrame:
    """Every permit as a JSON document with the decoded status and epoch-millisecond times."""
    return json_documents(decode_permits(Tables(spark, base).permits))


ROSTER_COLUMNS = ("company", "applicant", "phone", "location", "bay", "work_type", "content", "vehicle")


def permit_on_site_roster(spark: SparkSession, base: str) -> DataFrame:
    """Distinct roster of contractors on site now, any document status, no date filter."""
    p = Tables(spark, base).permits.where(F.col("work_status").isin(*ON_SITE))
    return p.select(*ROSTER_COLUMNS).distinct()


def permit_headcount_on_site(spark: SparkSession, base: str) -> DataFrame:
    """Approved permits on site now, per company and location: the permits and the people they cover.

    Same selection as the on-site card (approved, work status on site, no date filter), but
    ``headcount`` is summed as well, so the figure counts people and not only permits. NULL
    company or location forms its own group.
    """
    p = Tables(spark, base).permits.where((F.col("bill_status") == "C") & F.col("work_status").isin(*ON_SITE))
    return p.groupBy("company", "location").agg(
        F.count(F.lit(1)).alias("permits"),
        F.coalesce(F.sum("headcount"), F.lit(0)).cast("long").alias("headcount"),
        F.count_if(F.col("work_status") == TEMPORARILY_OUT).alias("permits_temporarily_out"),
    )


def contractor_dashboard_publish(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whole contractor dashboard run: compute every figure and replace each published collection.

    Each collection is written completely before it replaces the previous one. Returns one row
    per collection with its row count.
    """
    from ..sources.publish import publish_all
    from ..sources.store import Warehouse

    warehouse = Warehouse(spark)
    figures = {
        "permit_flow_nodes": permit_flow_nodes(spark, base, as_of),
        "permit_flow_links": permit_flow_links(spark, base, as_of),
        "permit_cards": permit_cards(spark, base),
        "permit_monthly_trend": permit_monthly_trend(spark, base, as_of),
        "permit_daily_trend": permit_daily_trend(spark, base, as_of),
        "permit_trend_labels": permit_trend_labels(spark, base, as_of),
        "permit_hazard_counts": permit_hazard_counts(spark, base, as_of),
        "permit_breakdowns": permit_breakdowns(spark, base, as_of),
        "permit_type_tree": permit_type_tree(spark, base, as_of),
        "permit_project_tree": permit_project_tree(spark, base, as_of),
        "permit_detail": permit_detail(spark, base),
        "permit_on_site_roster": permit_on_site_roster(spark, base),
    }
    out = publish_all(warehouse, figures)
    warehouse.stamp_freshness("contractor_dashboard")
    return spark.createDataFrame(out, "dataset string, rows long")
