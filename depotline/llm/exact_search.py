"""The highest inner products of whole-number vectors, exactly, by histogram selection.

Every query vector is scored against every other vector. Rather than sort or keep the scores, each pass
counts them in ``BINS`` equal bins of an interval of each query, over all vectors, and goes on with the
bin that holds the k-th highest score, until that score is known. A last pass then returns the scores
that reach it, and ties go to the smaller ids.

The vectors are dealt to groups of a bounded size, and the queries to all of them, so a task holds one
group's matrix and lets the queries pass by in blocks; nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .meetings import meetings

#: Vectors that a task holds at once, on average, and queries that it scores at once.
HELD, BLOCK = 8192, 256
BINS = 256
#: Scores beyond this count as this, so that the distance of any two fits a long.
MOST = (1 << 62) - 1

Visit = Callable[[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch], pa.RecordBatch]


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows, zeros after those that are shorter than others."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of rows of whole numbers, as longs of at most ``MOST``."""
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if most < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = [np.frompyfunc(int, 1, 1)(side) for side in (left, right)]
    return np.clip(exact[0] @ exact[1].T, -MOST, MOST).astype(np.int64)


def against_all(vectors: DataFrame, queries: DataFrame, groups: int, visit: Visit, schema: str) -> DataFrame:
    """What ``visit`` returns for each block of queries with each group of vectors.

    It gets the scores (a row for each query), which of them are with another id than the query's own,
    the group's ids in ascending order, and the queries' rows.
    """
    extra = [c for c in queries.columns if c not in ("id", "vector")]
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    kinds = {f.name: f.dataType for f in queries.schema}
    held = vectors.select(
        F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), F.lit(False).alias("asks"), "id", "vector",
        *(F.lit(None).cast(kinds[c]).alias(c) for c in extra),
    )
    asking = queries.select(everywhere.alias("group"), F.lit(True).alias("asks"), "id", "vector", *extra)
    dealt = held.union(asking).repartitionById(groups, "group").sortWithinPartitions("group", "asks", "id")

    def prepare(held: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return matrix(held["vector"]), held["id"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (right, ids), some in meetings(batches, prepare, BLOCK):
            left = matrix(some["vector"])
            width = min(left.shape[1], right.shape[1])
            yield visit(inner_products(left[:, :width], right[:, :width]), some["id"].to_numpy()[:, None] != ids, ids, some)

    return dealt.mapInArrow(run, schema)


def bin_width(span: np.ndarray) -> np.ndarray:
    return (span - 1) // BINS + 1


def count_bins(scores: np.ndarray, others: np.ndarray, ids: np.ndarray, queries: pa.RecordBatch) -> pa.RecordBatch:
    """How many scores fall in each bin of their query's interval, from the highest down to where k are found."""
    low, span, wanted = (queries[c].to_numpy()[:, None] for c in ("low", "span", "wanted"))
    apart = scores - low
    inside = others & (apart >= 0) & (apart < span)
    cells = np.arange(len(scores))[:, None] * BINS + apart // bin_width(span)
    counts = np.bincount(cells[inside], minlength=len(scores) * BINS).reshape(-1, BINS)
    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
    # A bin with k scores above it, in this group alone, lies below the k-th highest.
    row, place = np.nonzero((counts > 0) & (above < wanted))
    columns = [queries["id"].take(pa.array(row)), pa.array(place), pa.array(counts[row, place])]
    return pa.RecordBatch.from_arrays(columns, ["id", "bin", "n"])


def select_scores(k: int) -> Visit:
    """Scores that reach their query's k-th highest; of those equal to it, the k smallest ids will do."""

    def visit(scores: np.ndarray, others: np.ndarray, ids: np.ndarray, queries: pa.RecordBatch) -> pa.RecordBatch:
        kth = queries["low"].to_numpy()[:, None]
        ties = others & (scores == kth)
        row, place = np.nonzero((others & (scores > kth)) | (ties & (ties.cumsum(axis=1) <= k)))
        columns = [queries["id"].take(pa.array(row)), pa.array(ids[place]), pa.array(scores[row, place])]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "id", "score"])

    return visit


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` highest inner products of each query.

    Both inputs have a long ``id`` and a ``vector`` of whole numbers, as doubles. A query is scored with
    every vector whose id is not its own, and gets them all if there are fewer than ``k``. Ties go to the
    smaller id. Rows with a NULL id, or a vector that is NULL or holds NULL or a non-finite number, take no
    part. A shorter vector counts as if zeros followed. Vectors that share an id are scored one by one;
    of queries that share an id the one with the smallest vector asks. Products beyond
    ``MOST`` count as that.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors, queries = (df.select("id", "vector").where(F.col("id").isNotNull() & finite) for df in (vectors, queries))
    size = vectors.agg(
        F.count("*").alias("n"), F.max(F.array_max(F.transform("vector", F.abs))).alias("most")
    ).first()
    spark = vectors.sparkSession
    groups = max(size["n"] // HELD, int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # No score of a query lies beyond the sum of its components' sizes times the largest component.
    bound = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.abs(x)) * F.lit((size["most"] or 0.0) * 1.001)
    found = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    found = found.withColumn("bound", F.least(F.ceil(F.least(bound, F.lit(2.0**62))), F.lit(MOST)))
    found = reliable_checkpoint(found.selectExpr("id", "vector", "-bound AS low", "2 * bound + 1 AS span", f"{k}L AS wanted"))
    span = found.agg(F.max("span")).first()[0] or 1
    while span > 1:
        bins = against_all(vectors, found, groups, count_bins, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin"))) - F.col("n")
        width = f"((span - 1) div {BINS} + 1)"
        reached = bins.withColumn("above", above).join(found.drop("vector"), "id").where("above < wanted AND above + n >= wanted")
        reached = reached.selectExpr("id", f"low + bin * {width} AS kth", "wanted - above AS rest")
        # A query with fewer than k others keeps its low end, which they all reach.
        found = reliable_checkpoint(found.join(reached, "id", "left").selectExpr(
            "id", "vector", "coalesce(kth, low) AS low", f"if(kth IS NULL, 1L, {width}) AS span", "coalesce(rest, wanted) AS wanted"
        ))
        span = (span - 1) // BINS + 1
    best = against_all(vectors, found, groups, select_scores(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner products, in steps of 1/1024."""
    finite = lambda x: F.when(F.abs(x) < float("inf"), x.cast("double"))  # NaN is above all numbers
    whole = F.transform("embedding", lambda x: F.floor(finite(x) * 1024).cast("double"))
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return highest_products(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")
