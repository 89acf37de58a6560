"""Near-duplicate documents by SimHash, with a generalised pigeonhole search.

The 64 bits of the fingerprints are cut into parts, correlated bits together. Each part gets a
distance threshold of its own; when the thresholds plus one add up to the allowed distance plus one,
any two fingerprints within that distance agree within the threshold in at least one part. Parts and
thresholds are chosen by dynamic programming for the fewest expected candidates, from bit statistics
of all fingerprints. Two fingerprints meet when they share a variant of a part's bits with few flips;
their whole distance is then checked. Links become components, whose smallest id names the group.

Documents with equal fingerprints count as one during the search, so exact copies cost nothing there.
NULL, empty and white-space texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .columns import fresh_name, read_documents
from .components import connected_components
from .fingerprints import add_fingerprints

BITS = 64
#: What checking one candidate pair costs, where sorting and shuffling one emitted variant costs 1.
CHECK = 1 / 16


class Part(NamedTuple):
    bits: tuple[int, ...]
    threshold: int

    def mask(self) -> int:
        return signed(self.bits)

    def flips(self, most: int) -> list[int]:
        """Every way to flip at most ``most`` bits of this part."""
        return [signed(some) for n in range(most + 1) for some in combinations(self.bits, n)]


def signed(bits: Iterable[int]) -> int:
    """A long with these bits set."""
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how many have each two bits set, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            codes = batch["fingerprint"].to_numpy().view(np.uint64)
            bits = ((codes[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in cells.collect():
        both[row["cell"]] = row["n"]
    return prints.count(), both.reshape(BITS, BITS)


def group_bits(count: int, both: np.ndarray, n_parts: int) -> list[tuple[int, ...]]:
    """Cut the bits into parts of about equal width, each bit beside those it correlates with."""
    share = np.diag(both) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    for k in range(n_parts):
        part = [left.pop(0)]
        while len(part) < (BITS * (k + 1)) // n_parts - (BITS * k) // n_parts:
            part.append(left.pop(int(np.argmax(alike[np.ix_(left, part)].sum(axis=1)))))
        parts.append(tuple(sorted(part)))
    return parts


def choose_parts(count: int, both: np.ndarray, distance: int) -> list[Part]:
    """The cheapest parts and thresholds, by expected candidates and emitted variants per fingerprint."""
    share = np.diag(both) / max(count, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[Part]] = (float("inf"), [])
    for n_parts in range(1, distance + 2):
        plans = {0: (0.0, [])}  # spent budget -> cost and parts so far
        for bits in group_bits(count, both, n_parts):
            at = reduce(lambda p, q: np.convolve(p, [1 - q, q]), differ[list(bits)], np.ones(1))
            step: dict[int, tuple[float, list[Part]]] = {}
            for spent, (cost, parts) in plans.items():
                for threshold in range(-1, distance - spent + 1):
                    wide, narrow = -(-threshold // 2), threshold // 2
                    rows = lambda flips: sum(comb(len(bits), n) for n in range(flips + 1))
                    more = rows(wide) + rows(narrow) + count * at[: threshold + 1].sum() * CHECK if threshold >= 0 else 0
                    total = spent + threshold + 1
                    if total not in step or cost + more < step[total][0]:
                        step[total] = cost + more, [*parts, Part(bits, threshold)]
            plans = step
        if distance + 1 in plans and plans[distance + 1][0] < best[0]:
            best = plans[distance + 1]
    return [part for part in best[1] if part.threshold >= 0]


def find_links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints that differ in 1 to ``distance`` bits."""
    parts = choose_parts(*bit_statistics(prints), distance)

    def variants(name: str, round_up: int) -> DataFrame:
        """Each side flips half of a part's threshold: between them they span all of it."""

        def of(k: int, part: Part) -> Column:
            whole = F.col("fingerprint").bitwiseAND(part.mask())
            masks = F.array(*map(F.lit, part.flips((part.threshold + round_up) // 2)))
            return F.transform(masks, lambda m: F.struct(F.lit(k).alias("part"), whole.bitwiseXOR(m).alias("code")))

        each = F.explode(F.concat(*(of(k, part) for k, part in enumerate(parts))))
        return prints.select(F.col("fingerprint").alias(name), each.alias("v")).select(name, "v.part", "v.code")

    pairs = variants("x", 1).join(variants("y", 0), ["part", "code"])
    differ = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    near = pairs.where((F.col("x") != F.col("y")) & (differ <= distance))
    return near.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` (the group's smallest key) of every row."""
    prints = reliable_checkpoint(add_fingerprints(docs, key, text, shingle))
    distinct = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("key").alias("first")))
    groups = connected_components(find_links(distinct, distance))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", **how) -> DataFrame:
    """The document with the smallest key of each group of near duplicates, whole rows as in ``docs``.

    Rows that repeat that key stay; rows without a key are kept as they are.
    """
    kept = near_duplicate_groups(docs.where(F.col(key).isNotNull()), key, **how)
    name = fresh_name(docs, "_kept")
    kept = kept.where(F.col(key) == F.col("component_id")).select(F.col(key).alias(name)).distinct()
    return docs.join(kept, docs[key] == kept[name], "left").where(F.col(name).isNotNull() | docs[key].isNull()).select(docs["*"])


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicate_groups(read_documents(spark, source_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
