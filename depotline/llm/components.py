"""Connected components of a graph of long ids, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in links ``(a, b)``.

    In each pass every node joins its smallest neighbour, and that one's, if they are smaller. Nodes
    that have joined become one, and links within them vanish, so the graph shrinks fast and a dense
    group is crossed only once. No link reaches the driver, and each pass ends in a checkpoint.
    """
    swapped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    rest = reliable_checkpoint(links.select("a", "b").union(swapped).where("a <> b").distinct())
    found = None
    while found is None or not rest.isEmpty():
        nearest = rest.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("parent"))
        above = nearest.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        joined = reliable_checkpoint(nearest.join(above, "parent").select("node", "top"))
        if found is None:
            found = joined.select("node", F.col("top").alias("component"))
        else:
            moved = joined.select(F.col("node").alias("component"), "top")
            found = found.join(moved, "component", "left").select("node", F.coalesce("top", "component").alias("component"))
        found = reliable_checkpoint(found)
        for end in ("a", "b"):
            names = joined.select(F.col("node").alias(end), F.col("top").alias(f"new_{end}"))
            rest = rest.join(names, end)
        rest = rest.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a <> b")
        rest = reliable_checkpoint(rest.distinct())
    return found
