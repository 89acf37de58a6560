"""Extracts from the source systems into the warehouse replicas.

Replicas are keyed by ``id`` and compared on their whole payload, so an edit anywhere in a row is
seen (a narrow probe of a modification time can miss edits). Incremental extracts go through
``sync_replica``; full extracts replace the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_codes
from ..operators.people import person_dimension
from ..operators.workflow import with_process_key
from ..sources.store import Warehouse
from ..sources.tables import Tables
from .defects import REPORT_STATUS, TREATMENT_STATUS
from .permits import decode_permits
from .replication import replace_table, sync_replica

FAR_FUTURE = "9999-12-31"

REPORT_COLUMNS = (
    "id", "ticket_no", "status", "created_at", "responded_at", "project_short", "project", "reporter",
    "rectifier", "transferee", "responder", "modified_at",
)
TREATMENT_COLUMNS = (
    "id", "ticket_no", "status", "created_at", "rework_executor", "diagnostician", "component",
    "inherited_component", "cause", "responsible_unit", "audited_at", "modified_at",
)


def decode_reports(reports: DataFrame) -> DataFrame:
    return reports.withColumn("status", decode_codes("bill_status", REPORT_STATUS, "code")).select(*REPORT_COLUMNS)


def decode_treatments(treatments: DataFrame) -> DataFrame:
    """Every treatment code is decoded from the payload itself, so a re-run over unchanged input
    produces identical rows and nothing looks changed on every run."""
    return treatments.withColumn("status", decode_codes("bill_status", TREATMENT_STATUS, "code")).select(
        *TREATMENT_COLUMNS
    )


def _synced(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse(spark)
    sync_replica(warehouse, name, rows, ["id"])
    return warehouse.read("ods", name)


def extract_defect_reports(spark: SparkSession, base: str) -> DataFrame:
    """Defect reports with decoded status, incrementally synced into the replica."""
    return _synced(spark, "defect_reports", decode_reports(Tables(spark, base).defect_reports))


def extract_defect_treatments(spark: SparkSession, base: str) -> DataFrame:
    """Defect treatments with decoded status, incrementally synced into the replica."""
    return _synced(spark, "defect_treatments", decode_treatments(Tables(spark, base).defect_treatments))


def extract_permits(spark: SparkSession, base: str) -> DataFrame:
    """Contractor permits with decoded document status, incrementally synced into the replica."""
    return _synced(spark, "permits", decode_permits(Tables(spark, base).permits))


def overrides_replica(overrides: DataFrame) -> DataFrame:
    return overrides.select(
        "id", "day", "is_rest",
        F.nullif(F.col("swapped_with"), F.lit(FAR_FUTURE).cast("date")).alias("swapped_with"), "note",
    )


def extract_holiday_overrides(spark: SparkSession, base: str) -> DataFrame:
    """Full extract of the calendar overrides with the far-future placeholder date as NULL."""
    warehouse = Warehouse(spark)
    replace_table(warehouse, "holiday_overrides", overrides_replica(Tables(spark, base).holiday_overrides))
    return warehouse.read("ods", "holiday_overrides")


def extract_staff(spark: SparkSession, base: str) -> DataFrame:
    """The person dimension, one row per employee number, written as the person replica."""
    warehouse = Warehouse(spark)
    replace_table(warehouse, "person", person_dimension(Tables(spark, base).staff))
    return warehouse.read("ods", "person")


def proposals_with_people(proposals: DataFrame, staff: DataFrame) -> DataFrame:
    people = person_dimension(staff).select(
        F.col("employee_no").alias("_no"), F.col("name").alias("proposer_name"), "team", "org_l2"
    )
    j = proposals.join(people, proposals["proposer_no"] == people["_no"], "left")
    return j.select("id", "proposer_no", "proposer_name", "team", "org_l2", "division", "status", "submitted_at")


def extract_proposals(spark: SparkSession, base: str) -> DataFrame:
    """Proposals with the first proposer's name and organisation, synced into their replica."""
    t = Tables(spark, base)
    return _synced(spark, "proposals", proposals_with_people(t.proposals, t.staff))


WORKFLOW_LOG_COLUMNS = ("id", "instance_id", "ts", "activity", "result", "operator_no")
WORKFLOW_INSTANCE_COLUMNS = (
    "id", "instance_id", "ticket_no", "entity", "process", "process_key", "state", "root_id", "started_at",
)


def extract_workflow_log(spark: SparkSession, base: str) -> DataFrame:
    """The workflow operation log, incrementally synced into its replica.

    Rows that share an id are copies made by the extraction, so the replica keeps each distinct
    row once (a whole-row distinct, so rows that differ are never merged). The distinct is a
    hash aggregation keyed by the whole row, so the instance that owns a large share of the log
    is spread over many tasks.
    """
    log = Tables(spark, base).flow_log.select(*WORKFLOW_LOG_COLUMNS).distinct()
    return _synced(spark, "workflow_log", log)


def extract_workflow_instances(spark: SparkSession, base: str) -> DataFrame:
    """Workflow instances, finished and running, with the process key a running sub-instance
    inherits from its root, incrementally synced into their replica."""
    instances = with_process_key(Tables(spark, base).flow_instances).select(*WORKFLOW_INSTANCE_COLUMNS)
    return _synced(spark, "workflow_instances", instances)
