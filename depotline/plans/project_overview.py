"""One overview per vehicle project over all systems: defects, permits and wire labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_present, strip_ws
from ..functions.time import DEFAULT_AS_OF
from ..operators.enrich import union_dimensions
from ..operators.worktime import WorkCalendar
from ..sources.publish import publish_documents
from ..sources.store import Warehouse
from ..sources.tables import Tables
from .defects import DefectInputs, stage_rows, ticket_frame, with_sla
from .permits import ON_SITE

COUNTS = ("tickets", "open_tickets", "stages_decided", "stages_late", "n_permits", "permits_on_site", "n_labels")


def overview(stages: DataFrame, reports: DataFrame, permits: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per project named anywhere; ``stages`` carry the ``project`` of their ticket.

    Tickets are counted one by one first, so that one open in several stages counts once. Then all systems
    are stacked and added up together: a project that only one of them knows needs no outer join.
    """
    one = F.lit(1)
    tickets = stages.groupBy("ticket_no").agg(
        F.first("project").alias("project"), F.coalesce(F.bool_or("is_open"), F.lit(False)).alias("open"),
        F.count_if(F.col("status").isin("on_time", "late")).alias("decided"), F.count_if(F.col("status") == "late").alias("late"),
    )

    def facts(rows: DataFrame, **counts: Column) -> DataFrame:
        named = rows.where(is_present("project"))
        return named.select(strip_ws("project").alias("project"), *(count.cast("long").alias(name) for name, count in counts.items()))

    submitted = F.col("bill_status").isNull() | (F.col("bill_status") != "A")
    on_site = (F.col("bill_status") == "C") & F.col("work_status").isin(*ON_SITE)
    stacked = union_dimensions(
        facts(tickets, tickets=one, open_tickets=F.col("open"), stages_decided=F.col("decided"), stages_late=F.col("late")),
        facts(reports),  # older reports of a ticket may name other projects
        facts(permits, n_permits=submitted, permits_on_site=on_site),
        facts(labels, n_labels=one),
    )
    totals = stacked.groupBy("project").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS))
    late_rate = F.try_divide(F.lit(100.0) * F.col("stages_late"), F.col("stages_decided")).alias("late_rate")
    return totals.select("project", *COUNTS[:4], late_rate, *COUNTS[4:])


def project_overview(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the overview of all projects, replacing the last one whole."""
    t, inputs = Tables(spark, base), DefectInputs.read(spark, base)
    rows = stage_rows(ticket_frame(inputs), F.col("r.project").alias("project"))
    stages = with_sla(rows, WorkCalendar(spark, inputs.overrides), as_of)
    warehouse = Warehouse(spark)
    publish_documents(warehouse, overview(stages, inputs.reports, t.permits, t.wire_labels), "project_overview")
    return warehouse.read("pub", "project_overview")
