"""Consecutive row positions in a global order, computed without a single-partition window.

``orderBy`` range-partitions the rows (sampling the sort key, so a heavy group is spread over
several partitions when the key is unique), ``monotonically_increasing_id`` numbers rows within
each partition in sorted order, and a small table of per-partition counts (one row per
partition) turns those into global offsets. The sorted rows are checkpointed first, so the
numbering is stable if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def with_row_index(df: DataFrame, order: Sequence[str | Column], out: str = "row_index") -> DataFrame:
    """Add ``out``: the 0-based position of each row in the order given (ties broken arbitrarily)."""
    ordered = reliable_checkpoint(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(out, (F.col("_offset") + local).cast("long"))
        .drop("_mid", "_part", "_offset")
    )


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with NULL equal to NULL; the right side's copies of ``cols`` are dropped."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])
