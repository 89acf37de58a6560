"""Checks of stored and source data: replicas against their sources, and references without a partner."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.people import person_dimension
from ..session import reliable_checkpoint
from ..sources.store import Warehouse
from ..sources.tables import Tables
from .extracts import decode_reports, decode_treatments, overrides_replica, proposals_with_people
from .permits import decode_permits
from .replication import replace_table, sync_replica, work_report_extract

# Dataset -> the replica's name, its rows computed from the source, and the keys of incremental refreshes.
# The usual replica of work reports keeps those that left the source's window, so an exact one is kept beside it.
REPLICAS: dict[str, tuple[str, Callable[[Tables], DataFrame], tuple[str, ...]]] = {
    "defect_reports": ("defect_reports", lambda t: decode_reports(t.defect_reports), ("id",)),
    "defect_treatments": ("defect_treatments", lambda t: decode_treatments(t.defect_treatments), ("id",)),
    "permits": ("permits", lambda t: decode_permits(t.permits), ("id",)),
    "staff": ("person", lambda t: person_dimension(t.staff), ()),
    "work_reports": ("work_reports_current", lambda t: work_report_extract(t.work_report_snaps), ("id",)),
    "holiday_overrides": ("holiday_overrides", lambda t: overrides_replica(t.holiday_overrides), ()),
    "proposals": ("proposals", lambda t: proposals_with_people(t.proposals, t.staff), ("id",)),
}


def compare_rows(source: DataFrame, replica: DataFrame) -> DataFrame:
    """One row: ``source_rows``, ``replica_rows``, and how many are ``missing_rows`` in the replica or ``surplus_rows``.

    Whole rows are compared, NULL equal to NULL, and repeats count. Each distinct row gets one signed count
    over both sides, so copies are added up before the shuffle and nothing is joined.
    """
    sides = source.withColumn("_side", F.lit(1)).unionByName(replica.withColumn("_side", F.lit(-1)))
    balance = sides.groupBy(*source.columns).agg(F.sum("_side").alias("_more"), F.count(F.lit(1)).alias("_rows"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return balance.agg(
        total((F.col("_rows") + F.col("_more")) / 2).alias("source_rows"), total((F.col("_rows") - F.col("_more")) / 2).alias("replica_rows"),
        total(F.greatest("_more", F.lit(0))).alias("missing_rows"), total(F.greatest(-F.col("_more"), F.lit(0))).alias("surplus_rows"),
    )


def reconcile(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """:func:`compare_rows` for every replica as it is stored, by ``dataset``."""
    found = [
        compare_rows(rows(tables), warehouse.read("ods", name)).select(F.lit(dataset).alias("dataset"), "*")
        for dataset, (name, rows, _) in REPLICAS.items()
    ]
    return reduce(DataFrame.unionByName, found)


def replica_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Refresh all replicas, then compare each one, read back, with its source."""
    warehouse, tables = Warehouse(spark), Tables(spark, base)
    for name, rows, keys in REPLICAS.values():
        if keys:
            sync_replica(warehouse, name, rows(tables), keys, count_repeats=True)
        else:
            replace_table(warehouse, name, rows(tables))
    return reconcile(warehouse, tables)


# Column that others point to -> the columns that do.
REFERENCES: dict[str, tuple[str, ...]] = {
    "staff.employee_no": (
        "defect_reports.reporter", "defect_reports.rectifier", "defect_reports.transferee", "defect_reports.responder",
        "defect_treatments.rework_executor", "defect_treatments.diagnostician", "flow_log.operator_no", "permits.contact_no",
        "proposals.proposer_no", "work_report_snaps.worker",
    ),
    "staff.team": ("team_targets.team",),
    "defect_reports.ticket_no": ("defect_treatments.ticket_no",),
    "flow_instances.instance_id": ("flow_log.instance_id", "flow_instances.root_id"),
}


def reference_values(tables: Tables) -> DataFrame:
    """``reference``, ``value``, ``n`` rows with it and whether it ``exists`` in the column pointed to.

    Every table is read once; its values are counted there, and all meet in one aggregation, where a value's
    row knows the references that use it. References without rows have one with a NULL value and ``n`` 0.
    """
    columns: dict[str, list] = {}
    for target, references in REFERENCES.items():
        for place, reference in ((target, None), *((r, r) for r in references)):
            table, column = place.split(".")
            use = F.struct(F.lit(target).alias("target"), F.lit(reference).cast("string").alias("reference"), F.col(column).cast("string").alias("value"))
            columns.setdefault(table, []).append(use)
    uses = [getattr(tables, table).select(F.inline(F.array(*some))) for table, some in columns.items()]
    counted = reduce(DataFrame.unionByName, uses).groupBy("target", "value", "reference").agg(F.count(F.lit(1)).alias("n"))
    each = F.collect_list(F.when(F.col("reference").isNotNull(), F.struct("reference", "n")))
    met = counted.groupBy("target", "value").agg(F.bool_or(F.col("reference").isNull()).alias("exists"), each.alias("uses"))
    found = met.select("value", "exists", F.inline("uses")).select("reference", "value", "n", "exists")
    every = [(reference, None, 0, False) for references in REFERENCES.values() for reference in references]
    return found.union(tables.spark.createDataFrame(every, "reference string, value string, n long, exists boolean"))


def reference_integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per reference between source tables, rows with and without a partner; broken values are kept in ``meta.broken_references``."""
    values = reliable_checkpoint(reference_values(Tables(spark, base)))
    broken = F.col("value").isNotNull() & ~F.col("exists")
    Warehouse(spark).replace(values.where(broken).select("reference", "value", "n"), "meta", "broken_references")
    rows = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return values.groupBy("reference").agg(
        rows(F.col("value").isNotNull()).alias("n_rows"), rows(F.col("value").isNull()).alias("n_null"),
        rows(broken).alias("n_broken"), F.count_if(broken).alias("n_broken_values"),
    )
