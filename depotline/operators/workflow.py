"""Workflow log operators: instance lists, root-process inheritance and per-document milestones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank


@dataclass(frozen=True)
class Milestone:
    """The latest log time of ``(activity, result)`` on instances of ``flow``, exact match."""

    name: str
    flow: str
    activity: str
    result: str


REPORT_FLOW = "defect_report_flow"
TREATMENT_FLOW = "defect_treatment_flow"

# The defect milestones: report submission on the report flow; treatment submission and the
# consents of diagnostician, rework executor and reporter on the treatment flow.
DEFECT_MILESTONES: tuple[Milestone, ...] = (
    Milestone("report_submitted_at", REPORT_FLOW, "report submitted", "submit"),
    Milestone("treatment_submitted_at", TREATMENT_FLOW, "treatment submitted", "submit"),
    Milestone("diagnosed_at", TREATMENT_FLOW, "diagnostician", "Consent"),
    Milestone("reworked_at", TREATMENT_FLOW, "rework executor", "Consent"),
    Milestone("accepted_at", TREATMENT_FLOW, "reporter", "Consent"),
)


def with_process_key(instances: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``rows`` (by default every instance row) with ``process_key``: the row's own process if
    not blank, else its root's.

    The root is any instance row whose ``instance_id`` equals this row's ``root_id`` and whose
    process is not blank (the smallest such process if they differ). One hop only. Roots are
    reduced to one row per instance before the join, so a repeated instance cannot multiply rows.

    Only rows with a blank process and a root look their root up. The others join on a key of
    another kind (their own instance id, tagged 1, where roots are tagged 0), which never matches
    and spreads them by instance instead of sending every row without a root (a NULL key) to
    one task.
    """
    roots = (
        instances.where(~is_blank("process"))
        .groupBy(F.col("instance_id").alias("_root_instance"))
        .agg(F.min("process").alias("_root_process"))
        .withColumn("_root_kind", F.lit(0))
    )
    rows = instances if rows is None else rows
    needs_root = is_blank("process") & F.col("root_id").isNotNull()
    keyed = rows.withColumns(
        {
            "_lookup_kind": F.when(needs_root, F.lit(0)).otherwise(F.lit(1)),
            "_lookup_id": F.when(needs_root, F.col("root_id")).otherwise(F.col("instance_id")),
        }
    )
    cond = (keyed["_lookup_kind"] == roots["_root_kind"]) & (keyed["_lookup_id"] == roots["_root_instance"])
    joined = keyed.join(roots, cond, "left")
    key = F.when(~is_blank(F.col("process")), F.col("process")).otherwise(F.col("_root_process"))
    return joined.withColumn("process_key", key).drop(
        "_lookup_kind", "_lookup_id", "_root_kind", "_root_instance", "_root_process"
    )


def inherit_root_process(instances: DataFrame) -> DataFrame:
    """Running instance rows with ``process_key`` (see :func:`with_process_key`)."""
    return with_process_key(instances, instances.where(F.col("state") == "running"))


def workflow_instances(
    instances: DataFrame,
    reports: DataFrame,
    flows: tuple[str, ...] = (REPORT_FLOW, TREATMENT_FLOW),
    report_flow: str = REPORT_FLOW,
    distinct: bool = True,
) -> DataFrame:
    """Distinct ``(process, instance_id, ticket_no)`` of finished and running instances of ``flows``.

    A report-flow instance is kept only if its ticket has a report that is not a draft. With
    ``distinct=False`` repeats are left in, which saves a shuffle for consumers that only take
    maxima per ticket.
    """
    # A finished row belongs to its own process; a running row to its process key (its own
    # process, else its root's). One pass over the rows with the root lookup joined in.
    rows = with_process_key(instances, instances.where(F.col("state").isin("finished", "running")))
    flow = F.when(F.col("state") == "finished", F.col("process")).otherwise(F.col("process_key"))
    both = rows.select(flow.alias("process"), "instance_id", "ticket_no").where(F.col("process").isin(*flows))
    # Tickets with a submitted (non-draft) report, one row each; a report-flow row needs one. A
    # single left join keeps the instance list one branch, so its scans are planned once.
    live = (
        reports.where(F.col("bill_status").isNotNull() & (F.col("bill_status") != "A"))
        .select("ticket_no")
        .distinct()
        .withColumn("_live", F.lit(True))
    )
    rows = (
        both.join(live, "ticket_no", "left")
        .where((F.col("process") != F.lit(report_flow)) | F.col("_live").isNotNull())
        .select("process", "instance_id", "ticket_no")
    )
    return rows.distinct() if distinct else rows


def milestones(
    instances: DataFrame, log: DataFrame, specs: tuple[Milestone, ...] = DEFECT_MILESTONES, key: str = "ticket_no"
) -> DataFrame:
    """Per ``key`` with at least one instance: the latest ``ts`` of each milestone over its instances.

    The log is reduced to one row per ``(instance_id, milestone)`` before it meets the instances,
    with partial aggregation on the map side, so an instance holding a large share of the log
    never reaches one task whole.
    """
    hits = F.filter(
        F.array(*[
            F.when((F.col("activity") == s.activity) & (F.col("result") == s.result), F.lit(s.name)) for s in specs
        ]),
        lambda x: x.isNotNull(),
    )
    relevant = log.where(
        F.col("activity").isin(*{s.activity for s in specs}) & F.col("result").isin(*{s.result for s in specs})
    )
    latest = (
        relevant.select("instance_id", "ts", F.explode(hits).alias("_milestone"))
        .groupBy("instance_id", "_milestone")
        .agg(F.max("ts").alias("_ts"))
    )
    joined = instances.select(key, "process", "instance_id").join(latest, "instance_id", "left")
    aggs = [
        F.max(F.when((F.col("_milestone") == s.name) & (F.col("process") == s.flow), F.col("_ts"))).alias(s.name)
        for s in specs
    ]
    return joined.groupBy(key).agg(*aggs)
