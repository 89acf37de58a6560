"""Wire-marking print layouts: sleeve labels per spec, and connector positions per creator.

Label layout: each of the sixteen sleeve specs has an ``upper`` and a ``lower`` column that start
with the spec's title. Below it, each (project, creator) group of the spec, in order of its first
entry, gives a header row (project, creator) and then its labels in entry order. Position layout:
two columns per creator in order of first entry; a header (creator, '') then (position,
connector) rows. Rows are placed by a global ordered index, so no single task has to hold a whole
spec or creator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import null_safe_join, with_row_index
from ..session import reliable_checkpoint
from ..sources.store import Warehouse
from ..sources.tables import Tables

# The sixteen sleeve specs (size and colour), in sheet order.
SLEEVE_SPECS = (
    "4.8 yellow", "4.8 white",
    "6.4 yellow", "6.4 white", "6.4 red",
    "9.5 yellow", "9.5 white", "9.5 red",
    "12.7 yellow", "12.7 white", "12.7 red",
    "19.0 yellow", "19.0 white", "19.0 red",
    "25.4 white", "25.4 red",
)

#: Creators side by side on one position sheet, which bounds its number of columns.
CREATORS_PER_SHEET = 100


def rejected_labels(labels: DataFrame, specs=SLEEVE_SPECS) -> DataFrame:
    """Labels whose spec is not one of the known sleeve specs (NULL included)."""
    return labels.where(F.col("spec").isNull() | ~F.col("spec").isin(*specs))


def label_layout(labels: DataFrame, specs=SLEEVE_SPECS) -> DataFrame:
    """``(spec, col, row_no, value)`` cells of the label sheet; unknown specs are left out."""
    spark = labels.sparkSession
    known = labels.where(F.col("spec").isin(*specs)).select("spec", "project", "creator", "upper", "lower", "seq")
    groups = known.groupBy("spec", "project", "creator").agg(F.min("seq").alias("gmin"))
    items = null_safe_join(known, groups, ["spec", "project", "creator"]).select(
        "spec", "project", "creator", "gmin", F.lit(1).alias("kind"), "seq", "upper", "lower"
    )
    headers = groups.select(
        "spec", "project", "creator", "gmin", F.lit(0).alias("kind"), F.col("gmin").alias("seq"),
        F.col("project").alias("upper"), F.col("creator").alias("lower"),
    )
    rows = with_row_index(items.unionByName(headers), ["spec", "gmin", "project", "creator", "kind", "seq"], "_ix")
    first = rows.groupBy("spec").agg(F.min("_ix").alias("_first"))
    body = rows.join(F.broadcast(first), "spec").select(
        "spec", (F.col("_ix") - F.col("_first") + F.lit(2)).alias("row_no"), "upper", "lower"
    )
    titles = spark.createDataFrame([(s, 1, s, s) for s in specs], "spec string, row_no long, upper string, lower string")
    sheet = titles.unionByName(body)
    cells = F.array(
        F.struct(F.lit("upper").alias("col"), F.col("upper").alias("value")),
        F.struct(F.lit("lower").alias("col"), F.col("lower").alias("value")),
    )
    return sheet.select("spec", F.col("row_no").cast("long").alias("row_no"), F.inline(cells)).select(
        "spec", "col", "row_no", "value"
    )


def position_layout(positions: DataFrame) -> DataFrame:
    """``(creator_rank, row_no, left, right)`` cells of the connector-position sheet."""
    creators = positions.groupBy("creator").agg(F.min("seq").alias("gmin"))
    ranked = with_row_index(creators, ["gmin", "creator"], "_rank").withColumn("creator_rank", F.col("_rank") + 1)
    items = null_safe_join(positions.select("creator", "seq", "position", "connector"), creators, ["creator"]).select(
        "creator", "gmin", F.lit(1).alias("kind"), "seq", F.col("position").alias("left"),
        F.col("connector").alias("right"),
    )
    headers = creators.select(
        "creator", "gmin", F.lit(0).alias("kind"), F.col("gmin").alias("seq"), F.col("creator").alias("left"),
        F.lit("").alias("right"),
    )
    rows = with_row_index(items.unionByName(headers), ["gmin", "creator", "kind", "seq"], "_ix")
    first = rows.groupBy("creator").agg(F.min("_ix").alias("_first"))
    places = null_safe_join(first, ranked.select("creator", "creator_rank"), ["creator"])
    rows = null_safe_join(rows, places, ["creator"])
    return rows.select(
        F.col("creator_rank").cast("long").alias("creator_rank"),
        (F.col("_ix") - F.col("_first") + F.lit(1)).cast("long").alias("row_no"),
        "left",
        "right",
    )


def wire_label_layout(spark: SparkSession, base: str) -> DataFrame:
    """Label print layout; labels with an unknown spec are reported in ``pub.wire_label_rejects``."""
    labels = Tables(spark, base).wire_labels
    Warehouse(spark).replace(rejected_labels(labels), "pub", "wire_label_rejects")
    return label_layout(labels)


def wire_position_layout(spark: SparkSession, base: str) -> DataFrame:
    """Connector position print layout."""
    return position_layout(Tables(spark, base).wire_positions)


def label_sheet(cells: DataFrame, specs=SLEEVE_SPECS) -> DataFrame:
    """Pivot label cells into sheet rows: one column per spec and side, ordered as printed."""
    names = [f"{s} {c}" for s in specs for c in ("upper", "lower")]
    return (
        cells.withColumn("column", F.concat_ws(" ", "spec", "col"))
        .groupBy("row_no")
        .pivot("column", names)
        .agg(F.first("value"))
    )


def position_sheet(cells: DataFrame, per_sheet: int = CREATORS_PER_SHEET) -> DataFrame:
    """Pivot position cells into sheet rows: two columns per creator, side by side in order of rank.

    ``sheet`` numbers the sheets from 1; each has the columns of at most ``per_sheet`` creators, and the last
    one leaves those it doesn't need empty. Creators with fewer rows than others have NULLs below them.
    """
    most = cells.agg(F.max("creator_rank")).first()[0] or 0
    before = F.col("creator_rank") - 1
    placed = cells.withColumn("sheet", F.floor(before / per_sheet) + 1).withColumn("place", before % per_sheet + 1)
    places = list(range(1, min(most, per_sheet) + 1))
    sides = [F.first(side).alias(side) for side in ("left", "right")]
    return placed.groupBy("sheet", "row_no").pivot("place", places or [1]).agg(*sides)


def wire_label_sheets(spark: SparkSession, base: str, per_sheet: int = CREATORS_PER_SHEET) -> DataFrame:
    """Build both layouts and write them as CSV sheets; returns one row per kind of sheet written.

    The label sheet has two columns per sleeve spec, a position sheet two per creator (``sheet=1`` and so on,
    as one sheet holds at most ``per_sheet`` creators). Rejected labels are stored beside them.
    """
    t = Tables(spark, base)
    warehouse = Warehouse(spark)
    labels = t.wire_labels
    rejects_version, n_rejects = warehouse.replace_counted(rejected_labels(labels), "pub", "wire_label_rejects")
    sheets = []
    for name, frame, numbered in (
        ("wire_labels", label_sheet(label_layout(labels)), []),
        ("wire_positions", position_sheet(reliable_checkpoint(position_layout(t.wire_positions)), per_sheet), ["sheet"]),
    ):
        version, rows = warehouse.replace_counted(frame, "pub", f"{name}_sheet")
        path = f"{warehouse.path('pub', name + '_sheet')}/csv/v={version}"
        sheet = warehouse.read("pub", f"{name}_sheet").orderBy(*numbered, "row_no")
        sheet.write.mode("errorifexists").partitionBy(*numbered).option("header", True).csv(path)
        sheets.append((name, path, rows))
    sheets.append(
        ("wire_label_rejects", warehouse.path("pub", "wire_label_rejects") + f"/v={rejects_version}", n_rejects)
    )
    return spark.createDataFrame(sheets, "sheet string, path string, rows long")
