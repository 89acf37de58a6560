"""Per-ticket workflow milestones kept current while log rows stream in.

Log rows arrive in any order, late or repeated; none is dropped for lateness. A table keeps, for each
workflow instance, the latest time of each milestone's operation. Every micro-batch is reduced to one row
per instance, with partial aggregation, so an instance with a large share of the log is reduced before it
is shuffled; then the later of old and new times are stored. The table is the stream's only state: the
checkpoint keeps just the offsets, and a micro-batch that is repeated after a failure changes nothing.

Which ticket an instance belongs to, and to which flow, is looked up when the table is read. So it doesn't
matter whether an instance is known before its log rows or only long after.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.workflow import DEFECT_MILESTONES, workflow_instances
from ..session import stream_checkpoint
from ..sources.store import Warehouse, bucket_of
from ..sources.tables import SCHEMAS, Tables, table_files
from .snapshots import source_tag


def milestone_updates(log: DataFrame, specs=DEFECT_MILESTONES) -> DataFrame:
    """Per instance, the latest time of each milestone's operation in ``log``."""
    hit = {s.name: (F.col("activity") == s.activity) & (F.col("result") == s.result) for s in specs}
    relevant = log.where(reduce(or_, hit.values()))
    return relevant.groupBy("instance_id").agg(*(F.max(F.when(is_hit, F.col("ts"))).alias(name) for name, is_hit in hit.items()))


def upsert_writer(warehouse: Warehouse, name: str, buckets: int | None = None):
    """The ``foreachBatch`` function: bring the bucketed milestone table up to date with a batch of log rows.

    Only the buckets that hold an instance of the batch are rewritten; the others are carried over,
    so a micro-batch costs in proportion to the instances it touches, not to the whole table.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        updates = milestone_updates(batch)
        m = warehouse.manifest("dwd", name) if warehouse.exists("dwd", name) else None
        if m is None:
            n = buckets or max(1, int(warehouse.spark.conf.get("spark.sql.shuffle.partitions")))
            warehouse.replace_bucketed(updates, "dwd", name, ["instance_id"], n)
            return
        updates = updates.persist()
        try:
            bucket = bucket_of(["instance_id"], m["buckets"])
            # at most one value per bucket
            touched = [r[0] for r in updates.select(bucket.alias("_b")).distinct().collect()]
            both = warehouse.read_buckets("dwd", name, touched).unionByName(updates)
            times = [c for c in both.columns if c != "instance_id"]
            merged = both.groupBy("instance_id").agg(*(F.max(c).alias(c) for c in times))
            warehouse.update_buckets(merged, "dwd", name, touched)
        finally:
            updates.unpersist()

    return apply


def run_milestone_stream(
    spark: SparkSession,
    log_dir: str,
    name: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    warehouse: Warehouse | None = None,
):
    """Start the milestone stream over the log files in ``log_dir``; with ``available_now`` it
    processes what has arrived and stops, resuming from its checkpoint on the next start."""
    warehouse = warehouse or Warehouse(spark)
    log_stream = (
        spark.readStream.schema(SCHEMAS["flow_log"]).option("pathGlobFilter", file_glob).parquet(log_dir)
    )
    # Not at ``name`` itself: a stream of an older release left state there, without which Spark doesn't resume it.
    # The log is read again then, which changes no time in the table.
    writer = (
        log_stream.writeStream.foreachBatch(upsert_writer(warehouse, name))
        .option("checkpointLocation", stream_checkpoint(spark, warehouse.root, f"{name}_offsets"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def milestone_table(
    spark: SparkSession, instances: DataFrame, name: str, warehouse: Warehouse | None = None, specs=DEFECT_MILESTONES
) -> DataFrame:
    """The streamed milestones for every ticket with an instance (NULLs where no log row matched)."""
    table = (warehouse or Warehouse(spark)).read("dwd", name)
    joined = instances.select("ticket_no", "process", "instance_id").join(table, "instance_id", "left")
    return joined.groupBy("ticket_no").agg(*(F.max(F.when(F.col("process") == s.flow, F.col(s.name))).alias(s.name) for s in specs))


def stream_ticket_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Stream the workflow log of ``base`` into the milestone table and return the times per ticket."""
    t = Tables(spark, base)
    instances = workflow_instances(t.flow_instances, t.defect_reports)
    name = f"instance_milestones_stream_{source_tag(base)}"
    folder, pattern = table_files(spark, base, "flow_log")
    run_milestone_stream(spark, folder, name, file_glob=pattern)
    return milestone_table(spark, instances, name)
