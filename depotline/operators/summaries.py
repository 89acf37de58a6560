"""Dashboard-shaped aggregates: titled counts, breakdowns, tag counts, dense series, trees."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_tags


def count_cards(df: DataFrame, cards: Sequence[tuple[int, str, Column]]) -> DataFrame:
    """One ``(idx, title, value)`` row per card; cards may overlap and zeros are kept.

    All cards come from one conditional aggregate over a single scan.
    """
    agg = df.agg(*[F.count_if(cond).alias(f"_c{idx}") for idx, _, cond in cards])
    rows = F.array(*[
        F.struct(F.lit(idx).cast("int").alias("idx"), F.lit(title).alias("title"), F.col(f"_c{idx}").alias("value"))
        for idx, title, _ in cards
    ])
    return agg.select(F.inline(rows))


def breakdowns(df: DataFrame, dims: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """``(dimension, label, value)`` counts; each dimension has a label and a keep condition."""
    structs = F.array(*[
        F.struct(F.lit(name).alias("dimension"), label.cast("string").alias("label"), keep.alias("_keep"))
        for name, label, keep in dims
    ])
    return (
        df.select(F.inline(structs))
        .where(F.col("_keep"))
        .groupBy("dimension", "label")
        .agg(F.count(F.lit(1)).alias("value"))
    )


def tag_counts(df: DataFrame, col: str, sep: str = ",") -> DataFrame:
    """Count trimmed, non-empty pieces of a delimited column; repeats within a row count each time."""
    return (
        df.select(F.explode(split_tags(col, sep)).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("value"))
    )


def level_counts(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Flat count tree: one row per distinct combination of ``levels`` with its count."""
    return df.groupBy(*levels).agg(F.count(F.lit(1)).alias("value"))


def month_periods(last_month_start: date, n: int) -> list[date]:
    """The ``n`` month starts ending with ``last_month_start``, oldest first."""
    out = []
    y, m = last_month_start.year, last_month_start.month
    for _ in range(n):
        out.append(date(y, m, 1))
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return out[::-1]


def day_periods(last_day: date, n: int) -> list[date]:
    return [last_day - timedelta(days=i) for i in range(n - 1, -1, -1)]


def period_counts(
    spark: SparkSession,
    df: DataFrame,
    ts: str,
    series: dict[str, Column],
    periods: Sequence[date],
    grain: str,
) -> DataFrame:
    """Zero-filled ``(series, period, n)`` counts for the given month or day starts.

    Rows are bucketed by ``date_trunc`` of ``ts`` and counted with one aggregate; the spine of
    series and periods (a parameter, a few dozen rows) supplies the zeros.
    """
    first = periods[0]
    last = periods[-1]
    if grain == "month":
        end_excl = date(last.year + (last.month == 12), last.month % 12 + 1, 1)
        bucket = F.trunc(F.to_date(F.col(ts)), "month")
    else:
        end_excl = last + timedelta(days=1)
        bucket = F.to_date(F.col(ts))
    in_range = (F.col(ts) >= F.lit(first.isoformat()).cast("timestamp_ntz")) & (
        F.col(ts) < F.lit(end_excl.isoformat()).cast("timestamp_ntz")
    )
    names = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in series.items()]), lambda x: x.isNotNull())
    counts = (
        df.where(in_range)
        .select(bucket.alias("period"), F.explode(names).alias("series"))
        .groupBy("series", "period")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spine = spark.createDataFrame([(s, p) for s in series for p in periods], "series string, period date")
    return spine.join(counts, ["series", "period"], "left").select(
        "series", "period", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def period_change(series: DataFrame, last: date, previous: date) -> DataFrame:
    """Per series: ``cur`` and ``prev`` values, ``trend = cur >= prev`` and a change label.

    The label is ``+k%`` with ``k`` the integer part of ``cur/prev - 1`` when not falling and
    ``-k%`` with ``k`` the integer part of ``prev/cur - 1`` when falling; ``+∞%`` from zero,
    ``-∞%`` to zero, ``+0%`` when both are zero. ``pct_change`` is the true percentage change.
    """
    keys = [c for c in series.columns if c not in ("period", "n")]
    agg = series.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("period") == F.lit(last.isoformat()).cast("date"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("cur"),
        F.coalesce(F.sum(F.when(F.col("period") == F.lit(previous.isoformat()).cast("date"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("prev"),
    )
    cur, prev = F.col("cur"), F.col("prev")
    up = F.concat(F.lit("+"), F.expr("(cur - prev) div prev").cast("string"), F.lit("%"))
    down = F.concat(F.lit("-"), F.expr("(prev - cur) div cur").cast("string"), F.lit("%"))
    label = (
        F.when((cur >= prev) & (prev == 0) & (cur > 0), F.lit("+∞%"))
        .when((cur >= prev) & (prev == 0), F.lit("+0%"))
        .when(cur >= prev, up)
        .when(cur == 0, F.lit("-∞%"))
        .otherwise(down)
    )
    return agg.select(
        *keys,
        "cur",
        "prev",
        (cur >= prev).alias("trend"),
        label.alias("label"),
        F.try_divide((cur - prev) * F.lit(100.0), prev.cast("double")).alias("pct_change"),
    )


def nest_children(df: DataFrame, parent: Sequence[str], children: Sequence[str], name: str = "sub") -> DataFrame:
    """One row per parent with an array of child records, sorted by the child columns in order.

    The child list of a parent is bounded by the parent's distinct children (teams of a unit,
    nodes of a tree level), not by the raw row count.
    """
    return df.groupBy(*parent).agg(F.sort_array(F.collect_list(F.struct(*children))).alias(name))
