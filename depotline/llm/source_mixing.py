"""Mixing sources to target weights: how often each document goes into the mix.

Each source gets a share of the mix by weight, up to a multiple of its own size; what a full source
cannot take is shared out again among the others. A document's expected number of copies is then its
source's target over its size. Whole copies are certain; the fractions are settled by pivotal
rounding: two documents of a source trade probability, weighted by their words, in a random direction
until one of them is all in or all out, so the expected words of the source never change. The last
open document of each bunch goes on to the next level of a tree of bunches, until one is left per
source, which is rounded to the nearer side.

Rows that agree in document id, source and size share one decision. NULL texts have size zero and
NULL sources form a source of their own. Draws depend on the rows and the seed only, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import null_safe_join, with_row_index
from ..session import reliable_checkpoint
from .columns import count_words, fresh_name, read_documents

WEIGHTS = (5, 2, 1)
#: Documents settled together by one task, and open documents that go on to one bunch of the next level.
BUNCH = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from one row per source with its size.

    Sources in code-point order, NULL last, take the weights in turn. Targets are the weight times a
    common level, at most ``most`` times the source's size; the level rises until they add up.
    """
    indexed = with_row_index(sizes, [F.col("source").asc_nulls_last()], "place")
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights)).cast("int"))
    table = reliable_checkpoint(indexed.select("source", "source_size", weight.alias("weight")))
    limit = F.col("source_size") * float(most)
    wanted = float(table.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        capped = limit <= F.col("weight") * level
        row = table.agg(
            F.coalesce(F.sum(F.when(capped, limit)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count_if(capped).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (wanted - row["taken"]) / row["open"]
    target = F.least(limit, F.col("weight") * level) if row["open"] else limit
    return table.select("source", "source_size", target.alias("target"))


def settle(bunch: pd.DataFrame, seed: str, last: bool) -> pd.DataFrame:
    """Pivotal rounding of one bunch: all but one of the fractions in ``p`` become 0 or 1.

    Large documents come first, so that the one left open is small.
    """
    bunch = bunch.sort_values(["words", "document"], ascending=[False, True], ignore_index=True)
    draw = Random(seed)
    chance, words = bunch["p"].tolist(), bunch["words"].tolist()
    held = None
    for k, p in enumerate(chance):
        if not 0 < p < 1:
            continue
        if held is None:
            held = k
            continue
        a, b = words[held], words[k]
        up = min((1 - chance[held]) * a, p * b)  # words that can move to the held document
        down = min(chance[held] * a, (1 - p) * b)
        moved = up if draw.random() * (up + down) < down else -down
        after = chance[held] + moved / a, p - moved / b
        chance[held], chance[k] = (min(max(x, 0.0), 1.0) if 1e-9 < x < 1 - 1e-9 else float(round(x)) for x in after)
        held = next((i for i in (k, held) if 0 < chance[i] < 1), None)
    if last and held is not None:
        chance[held] = float(chance[held] >= 0.5)
    return bunch.assign(p=chance)


def round_fractions(rows: DataFrame, seed: int) -> DataFrame:
    """Settle the fraction ``p`` of all rows ``(document, source, size, words, p)``, source by source."""
    largest = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    bunches = -(-largest // BUNCH) if largest else 0
    done, level = None, 0
    while bunches:
        number, last = level, bunches == 1
        name = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "document", "words"), F.lit(bunches))

        def run(key: tuple, bunch: pd.DataFrame) -> pd.DataFrame:
            return settle(bunch, f"{seed}/{number}/{key}", last)

        settled = rows.groupBy("source", name.alias("bunch")).applyInPandas(run, rows.schema)
        settled = reliable_checkpoint(settled)
        open_rows = F.col("p").between(0, 1) & ~F.col("p").isin(0.0, 1.0)
        closed = settled.where(~open_rows)
        done = closed if done is None else done.union(closed)
        if last:
            return done
        rows, level = settled.where(open_rows), level + 1
        bunches = -(-bunches // BUNCH)
    return rows


def plan_mix(
    sized: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """Copies of each distinct ``(doc_id, source, size)``, with ``source_size`` and ``target``."""
    alike = reliable_checkpoint(sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")))
    sizes = alike.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = reliable_checkpoint(null_safe_join(alike, targets, ["source"]).withColumn("rate", rate))
    fraction = F.col("rate") - F.floor("rate")
    words = (F.col("size") * F.col("rows")).cast("double")
    # Pandas would turn long ids into floats if one is NULL, so it gets a text that is never NULL.
    rated = rated.withColumn("document", F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), F.lit("none")))
    parts = rated.select("document", "source", "size", words.alias("words"), fraction.alias("p"))
    settled = round_fractions(parts.where("words > 0 and p > 0"), seed).select("document", "source", "size", "p")
    joined = null_safe_join(rated, settled, ["document", "source", "size"], "left")
    copies = (F.floor("rate") + F.coalesce("p", F.lit(0.0))).cast("int")
    return joined.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def with_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size"))


def mix_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as its copies say."""
    keys = {"doc_id": F.col("doc_id"), "source": F.col("source").cast("string"), "size": count_words(F.col("text"))}
    names = {key: fresh_name(docs, f"_mix_{key}") for key in keys}
    copies = fresh_name(docs, "_mix_copies")
    planned = plan_mix(with_sizes(docs), **how).where("copies > 0")
    planned = planned.select(*(F.col(k).alias(v) for k, v in names.items()), F.col("copies").alias(copies))
    marked = docs.withColumns({names[k]: v for k, v in keys.items()})
    mixed = null_safe_join(marked, planned, list(names.values()))
    return mixed.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def planned_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document its size and the words the mix takes of it, beside its source's size and target."""
    sized = reliable_checkpoint(with_sizes(read_documents(spark, source_dir)))
    planned = null_safe_join(sized, plan_mix(sized), ["doc_id", "source", "size"])
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc_id", "source", "size", "source_size", "target", "copies", taken)
