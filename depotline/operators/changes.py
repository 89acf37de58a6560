"""Snapshot comparison and incremental application of changes.

Keys are classed by comparing, per key, the *set* of distinct payload tuples on each side:

* both sides are stacked with side flags, each payload is reduced to a 128-bit digest that tells NULLs
  from values, and rows are grouped by ``keys + digest``;
* a second grouping by ``keys`` tells whether the key is on one side only, or whether any of its
  tuples is missing on one side.

Both steps are hash aggregations with map-side partial aggregation, so a key that owns a large
share of the rows is collapsed before the shuffle, and no join is needed. Only keys and digests are
shuffled, however wide the rows are; whole rows are fetched later for the keys that differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_THRESHOLD = 2000


def change_set(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    count_repeats: bool = False,
) -> DataFrame:
    """``(keys..., change_type)`` for keys that are ``new``, ``deleted`` or ``changed``.

    With ``count_repeats``, keys whose tuples only repeat more or less often are ``recounted``.

    ``compare`` defaults to every non-key column of ``source``. Repeated rows do not change a
    key's tuple set; keys with equal sets give no row.
    """
    keys = list(keys)
    compare = [c for c in source.columns if c not in keys] if compare is None else list(compare)
    if sorted(c for c in target.columns if c in compare) != sorted(compare):
        raise ValueError("target lacks some compared columns")
    cols = keys + compare
    stacked = target.select(*cols, F.lit(1).alias("_t"), F.lit(0).alias("_s")).unionByName(
        source.select(*cols, F.lit(0).alias("_t"), F.lit(1).alias("_s"))
    )
    return change_set_of_sides(stacked, keys, compare, count_repeats)


def payload_digest(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes over ``columns``, named ``_d1`` and ``_d2``.

    Spark's hashes skip NULLs, so each column also brings whether it is NULL. Nested columns, which may
    hold NULLs inside, are hashed as JSON.
    """
    nested = (T.ArrayType, T.StructType)
    parts = []
    for c in columns:
        whole = F.to_json(F.struct(c), {"ignoreNullFields": "false"}) if isinstance(df.schema[c].dataType, nested) else F.col(c)
        parts += [whole, F.col(c).isNull()]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"_d{seed}") for seed in (1, 2)]


def change_set_of_sides(
    stacked: DataFrame, keys: Sequence[str], compare: Sequence[str], count_repeats: bool = False
) -> DataFrame:
    """:func:`change_set` for rows of both sides in one frame, flagged by 0/1 columns ``_t``
    (in the target) and ``_s`` (in the source); lets both snapshots come from one scan."""
    keys = list(keys)
    digests = stacked.select(*keys, *payload_digest(stacked, compare), "_t", "_s")
    tuples = digests.groupBy(*keys, "_d1", "_d2").agg(
        F.max("_t").alias("_t"), F.max("_s").alias("_s"), (F.sum("_t") == F.sum("_s")).alias("_even")
    )
    per_key = tuples.groupBy(*keys).agg(
        F.max("_t").alias("_has_t"), F.max("_s").alias("_has_s"), F.min(F.col("_t") * F.col("_s")).alias("_shared"),
        F.min("_even").alias("_even"),
    )
    change = (
        F.when(F.col("_has_t") == 0, F.lit("new"))
        .when(F.col("_has_s") == 0, F.lit("deleted"))
        .when(F.col("_shared") == 0, F.lit("changed"))
        .when(F.lit(count_repeats) & ~F.col("_even"), F.lit("recounted"))
    )
    return per_key.select(*keys, change.alias("change_type")).where(F.col("change_type").isNotNull())


def change_counts(changes: DataFrame, extra_aggs: Sequence = ()) -> DataFrame:
    """One row: ``n_new, n_deleted, n_changed`` (distinct keys), plus any ``extra_aggs``."""
    return changes.agg(
        F.count_if(F.col("change_type") == "new").alias("n_new"),
        F.count_if(F.col("change_type") == "deleted").alias("n_deleted"),
        F.count_if(F.col("change_type") == "changed").alias("n_changed"),
        *extra_aggs,
    )


def refresh_decision(
    changes: DataFrame,
    threshold: int | None = DEFAULT_THRESHOLD,
    target_exists: bool = True,
    schema_matches: bool = True,
    extra_aggs: Sequence = (),
) -> DataFrame:
    """One row ``n_new, n_deleted, n_changed, mode, reason``.

    Full refresh if the target is missing, its columns drifted, or ``n_new + n_changed``
    reaches ``threshold``; deletes never count. ``threshold=None`` disables the last rule.
    ``extra_aggs`` are computed in the same pass and appended to the row.
    """
    counts = change_counts(changes, extra_aggs)
    extra_names = [c for c in counts.columns if c not in ("n_new", "n_deleted", "n_changed")]
    over = (
        (F.col("n_new") + F.col("n_changed") >= F.lit(threshold)) if threshold is not None else F.lit(False)
    )
    reason = (
        F.when(F.lit(not target_exists), F.lit("no_target"))
        .when(F.lit(not schema_matches), F.lit("schema_drift"))
        .when(over, F.lit("threshold"))
        .otherwise(F.lit("none"))
    )
    return counts.select(
        "n_new",
        "n_deleted",
        "n_changed",
        F.when(reason == "none", F.lit("incremental")).otherwise(F.lit("full")).alias("mode"),
        reason.alias("reason"),
        *extra_names,
    )


def apply_changes(
    target: DataFrame,
    source: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    propagate_deletes: bool = True,
) -> DataFrame:
    """Incremental refresh: the target minus removed keys, plus source rows of new and changed keys.

    Groups are replaced whole: every row of a touched key leaves, and every source row of it
    comes in; repeated rows stay as often as they occur on their side. With
    ``propagate_deletes=False`` deleted keys keep their rows.
    """
    keys = list(keys)
    removed_types = ["deleted", "changed", "recounted"] if propagate_deletes else ["changed", "recounted"]
    removed = changes.where(F.col("change_type").isin(*removed_types)).select(*keys)
    fetched = changes.where(F.col("change_type").isin("new", "changed", "recounted")).select(*keys)
    kept = target.join(removed, keys, "left_anti")
    added = source.join(fetched, keys, "left_semi")
    return kept.unionByName(added.select(*target.columns))


def full_refresh(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str], propagate_deletes: bool = True
) -> DataFrame:
    """Full refresh with the same rows as :func:`apply_changes`: the source, plus (when deletes
    are not propagated) every target row of keys absent from the source. Kept target rows take
    the source's columns: a column the target lacks is NULL there, one only it has is dropped."""
    if propagate_deletes or target is None:
        return source
    gone = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    gone = gone.select(*[c for c in gone.columns if c in source.columns])
    return source.unionByName(gone, allowMissingColumns=True).select(*source.columns)


def schema_drift(current: DataFrame, saved: DataFrame) -> DataFrame:
    """Compare two ``(name, type)`` column lists: one row per added, removed or retyped name."""
    c = current.select(F.col("name"), F.lower("type").alias("current_type"))
    s = saved.select(F.col("name"), F.lower("type").alias("saved_type"))
    j = c.join(s, "name", "full_outer")
    status = (
        F.when(F.col("saved_type").isNull(), F.lit("added"))
        .when(F.col("current_type").isNull(), F.lit("removed"))
        .when(F.col("current_type") != F.col("saved_type"), F.lit("retyped"))
    )
    return j.select("name", "current_type", "saved_type", status.alias("status")).where(F.col("status").isNotNull())
