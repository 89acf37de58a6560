"""Defect treatments stored with fields of their report, so an edited report counts as an edit of its treatments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_codes
from ..functions.time import ts_lit
from ..operators.enrich import Lookup, lookup_chain
from ..sources.store import Warehouse
from ..sources.tables import Tables
from .defects import REPORT_STATUS, TREATMENT_STATUS
from .replication import SyncOutcome, sync_replica

LAST_SYNC = datetime(2024, 12, 1)
COLUMNS = ("id", "ticket_no", "treatment_status", "report_id", "report_status", "project", "reporter", "version_at")


def treatments_with_reports(treatments: DataFrame, reports: DataFrame) -> DataFrame:
    """Each treatment with its report's id, status, project and reporter, NULL without one.

    The report is the one with the same ticket and the largest id. ``version_at`` is the later of the two
    documents' modification times.
    """
    lines = treatments.select(
        "id", "ticket_no", decode_codes("bill_status", TREATMENT_STATUS, "code").alias("treatment_status"), "modified_at"
    )
    fields = {"id": "report_id", "status": "report_status", "project": "project", "reporter": "reporter", "modified_at": "report_modified_at"}
    headers = reports.withColumn("status", decode_codes("bill_status", REPORT_STATUS, "code"))
    joined = lookup_chain(lines, [Lookup(headers, "ticket_no", "ticket_no", fields, order="id")])
    return joined.withColumn("version_at", F.greatest("modified_at", "report_modified_at")).select(*COLUMNS)


def sync_treatments(warehouse: Warehouse, treatments: DataFrame, reports: DataFrame, name: str) -> SyncOutcome:
    """Bring the replica ``name`` up to date, fetching only treatments whose version isn't the stored one.

    Versions are compared, not whole rows, so no text moves for treatments that stay. The report's id is
    part of the version, as a new report can be older than its treatment.
    """
    return sync_replica(
        warehouse, name, treatments_with_reports(treatments, reports), ["id"], compare=["version_at", "report_id"], threshold=None
    )


def sync_treatments_with_reports(spark: SparkSession, base: str, last_sync: datetime = LAST_SYNC) -> DataFrame:
    """The treatment replica after a sync; ``refetched`` marks those that changed, or whose report did, after ``last_sync``.

    Each source folder has a replica of its own, as versions of different sources can't be compared.
    """
    from ..streaming.snapshots import source_tag

    tables, warehouse = Tables(spark, base), Warehouse(spark)
    name = f"treatments_with_reports_{source_tag(base)}"
    sync_treatments(warehouse, tables.defect_treatments, tables.defect_reports, name)
    return warehouse.read("ods", name).withColumn("refetched", F.col("version_at") > ts_lit(last_sync))
