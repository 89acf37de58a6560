"""Enrichment joins used when replicating header/line documents and their lookups.

* a line inherits its header's version columns, so editing a header re-syncs all of its lines;
* chains of lookups (line to header to person and project) are plain left joins;
* multi-select bridge rows get the id of the document they belong to, orphans kept;
* parents can be kept only when a child matching a condition exists (a semi-join), or expanded
  to one row per matching child (an inner join);
* constant conditions on the joined side go into the join, so unmatched rows stay.

Every join is an equi-join. Lookup sides are first reduced to one row per key with aggregations
that combine on the map side, so a repeated key can neither multiply rows nor gather into one
task; whether a side is broadcast is left to adaptive execution, which decides from its measured
size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _one_per_key(df: DataFrame, key: str, columns: Sequence[str], order: str | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row with the largest ``order`` (ties: largest values),
    or, without ``order``, the largest value of each column."""
    df = df.where(F.col(key).isNotNull())
    if order is None:
        return df.groupBy(key).agg(*[F.max(c).alias(c) for c in columns])
    chosen = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(F.col(order), *[F.col(c) for c in columns]))
    return df.groupBy(key).agg(chosen.alias("_chosen")).select(key, *[F.col(f"_chosen.{c}").alias(c) for c in columns])


def inherit_version(
    lines: DataFrame,
    headers: DataFrame,
    fk: str,
    header_key: str = "id",
    columns: Sequence[str] = ("modified_at",),
    prefix: str = "header_",
) -> DataFrame:
    """Add ``<prefix><col>`` to each line: its header's version columns (the latest if a header
    key repeats). Lines without a header get NULLs and are kept."""
    h = _one_per_key(headers, header_key, list(columns)).select(
        F.col(header_key).alias("_hdr_key"), *[F.col(c).alias(prefix + c) for c in columns]
    )
    return lines.join(h, lines[fk] == h["_hdr_key"], "left").drop("_hdr_key")


@dataclass(frozen=True)
class Lookup:
    """One step of a lookup chain: match ``on`` (a column of the frame so far) with ``key`` of
    ``table`` and bring ``columns`` (source name -> output name). ``order`` picks the row kept
    when ``key`` repeats (largest wins)."""

    table: DataFrame
    on: str
    key: str
    columns: Mapping[str, str] = field(default_factory=dict)
    order: str | None = None


def lookup_chain(fact: DataFrame, steps: Sequence[Lookup]) -> DataFrame:
    """Left-join each step in turn; a later step may match on a column an earlier one added."""
    out = fact
    for i, step in enumerate(steps):
        src = list(step.columns)
        dim = _one_per_key(step.table, step.key, src, step.order)
        tmp = f"_lk{i}_key"
        dim = dim.select(F.col(step.key).alias(tmp), *[F.col(c).alias(step.columns[c]) for c in src])
        out = out.join(dim, out[step.on] == dim[tmp], "left").drop(tmp)
    return out


def resolve_bridge(bridge: DataFrame, lines: DataFrame, bridge_fk: str, line_key: str, document_col: str,
                   out: str = "document_id") -> DataFrame:
    """Give each bridge row (a multi-select link to a line) the document id of that line.

    Bridge rows whose line is unknown stay, with a NULL ``out``."""
    ids = _one_per_key(lines, line_key, [document_col]).select(
        F.col(line_key).alias("_br_line"), F.col(document_col).alias(out)
    )
    return bridge.join(ids, bridge[bridge_fk] == ids["_br_line"], "left").drop("_br_line")


def exists_child(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                 cond: Column | None = None) -> DataFrame:
    """Parents with at least one child (optionally matching ``cond``); each parent row once."""
    kids = child if cond is None else child.where(cond)
    kids = kids.select(F.col(child_key).alias("_ex_key"))
    return parent.join(kids, parent[parent_key] == kids["_ex_key"], "left_semi")


def expand_lines(headers: DataFrame, lines: DataFrame, header_key: str, line_fk: str,
                 cond: Column | None = None, line_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per header and matching line (an inner join); headers without a match drop out,
    which is what a filter on the line side of a left join does too."""
    kept = lines if cond is None else lines.where(cond)
    cols = [c for c in (line_columns or kept.columns) if c != line_fk]
    kept = kept.select(F.col(line_fk).alias("_ln_fk"), *cols)
    return headers.join(kept, headers[header_key] == kept["_ln_fk"], "inner").drop("_ln_fk")


def join_matching(df: DataFrame, other: DataFrame, left_key: str, right_key: str, cond: Column,
                  columns: Mapping[str, str]) -> DataFrame:
    """Left join with constant conditions on ``other`` applied before the join, so rows of
    ``df`` without a matching row stay (with NULLs) instead of being filtered away."""
    src = list(columns)
    right = other.where(cond).select(F.col(right_key).alias("_jm_key"), *[F.col(c).alias(columns[c]) for c in src])
    return df.join(right, df[left_key] == right["_jm_key"], "left").drop("_jm_key")


def union_dimensions(*frames: DataFrame) -> DataFrame:
    """Stack frames of one kind by column name; repeated rows are kept and a column missing from
    a frame is NULL there."""
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sql_transform(spark: SparkSession, sql: str, args: Mapping | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL over stored tables and the given frames, referenced as ``{name}`` in the text;
    ``args`` binds named parameters (``:name``)."""
    return spark.sql(sql, args=dict(args) if args else None, **frames)
