"""How approval workflows go: time waited for each step, and where every document stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import date_lit, micros_since_epoch
from ..operators.enrich import Lookup, lookup_chain
from ..operators.people import person_dimension
from ..operators.worktime import MINUTE_US, MONDAY, WorkCalendar
from ..sources.tables import Tables


def with_waits(log: DataFrame, calendar: WorkCalendar, instances: DataFrame) -> DataFrame:
    """Each log row once, with ``waited``: working microseconds since the latest strictly earlier row of the same instance, else NULL.

    The earlier row is looked for within the instance's day first; only the first rows of a day need an
    earlier day, which one row per instance and day tells. So an instance with a large share of the log is
    spread over its days. The same row brings the columns of ``instances``, which has one row per instance,
    so that log rows needn't be gathered by instance for them. Copies of a row don't change a day's latest time.
    """
    log = log.withColumn("day", F.coalesce(F.to_date("ts"), date_lit(MONDAY)))  # a row without a time needs its instance too
    days = log.groupBy("instance_id", "day").agg(F.max("ts").alias("last"))
    days_before = Window.partitionBy("instance_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("instance_id", "day", F.max("last").over(days_before).alias("day_before")).join(instances, "instance_id", "left")
    rows = log.dropDuplicates(["id"]).repartition("instance_id", "day").withColumn("at", micros_since_epoch(F.col("ts")))
    earlier = Window.partitionBy("instance_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.max("ts").over(earlier)).drop("at").join(days, ["instance_id", "day"], "left")
    rows = calendar.with_clock(calendar.with_clock(rows, "ts", "clock"), F.coalesce("before", "day_before"), "since")
    return rows.withColumn("waited", F.col("clock") - F.col("since")).drop("day", "before", "day_before", "clock", "since")


def step_times(log: DataFrame, instances: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Per entity and activity: operations, rejections, and the mean and largest wait in working minutes.

    Rows that share an id count once.
    """
    entities = instances.groupBy("instance_id").agg(F.min("entity").alias("entity"))
    rows = log.select("id", "instance_id", "ts", "activity", (F.col("result") == "Reject").alias("rejected"))
    minutes = lambda micros: micros / F.lit(float(MINUTE_US))
    return with_waits(rows, calendar, entities).groupBy("entity", "activity").agg(
        F.count(F.lit(1)).alias("n_operations"), F.count_if("rejected").alias("n_rejected"),
        minutes(F.try_divide(F.sum("waited"), F.count("waited"))).alias("avg_wait_minutes"),
        minutes(F.max("waited")).alias("max_wait_minutes"),
    )


def workflow_step_times(spark: SparkSession, base: str) -> DataFrame:
    """Operations, rejections and working time waited, per document type and workflow step."""
    t = Tables(spark, base)
    return step_times(t.flow_log, t.flow_instances, WorkCalendar(spark, t.holiday_overrides))


def progress_of_documents(instances: DataFrame, log: DataFrame, staff: DataFrame, reports: DataFrame) -> DataFrame:
    """Each document's state from all its workflow instances together, and its last operation.

    An instance listed both as running and as finished is finished. Instances and log are each reduced to
    one row per instance before they meet.
    """
    states = instances.groupBy("entity", "ticket_no", "instance_id").agg(
        (F.coalesce(F.bool_or(F.col("state") == "running"), F.lit(False)) & ~F.coalesce(F.bool_or(F.col("state") == "finished"), F.lit(False))).alias("runs")
    )
    last = log.groupBy("instance_id").agg(F.max(F.struct("ts", "id", "activity", "result", "operator_no")).alias("last"))
    documents = states.join(last, "instance_id", "left").groupBy("entity", "ticket_no").agg(
        F.count("instance_id").alias("n_instances"), F.bool_or("runs").alias("is_running"), F.max("last").alias("last")
    ).select(
        "entity", "ticket_no", "n_instances", "is_running", F.col("last.ts").alias("last_at"), F.col("last.activity").alias("last_activity"),
        F.col("last.result").alias("last_result"), F.col("last.operator_no").alias("last_operator"),
    )
    return lookup_chain(documents, [
        Lookup(person_dimension(staff), "last_operator", "employee_no", {"name": "operator_name", "org_l2": "operator_unit"}),
        Lookup(reports, "ticket_no", "ticket_no", {"project": "project"}, order="id"),
    ])


def document_progress(spark: SparkSession, base: str) -> DataFrame:
    """Where every document in a workflow stands: running or finished, last operation, operator and project."""
    t = Tables(spark, base)
    return progress_of_documents(t.flow_instances, t.flow_log, t.staff, t.defect_reports)
