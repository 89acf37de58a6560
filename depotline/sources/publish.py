"""Published document collections.

A collection is replaced whole: the new documents are written completely as the next version
and only then committed, so readers see either the old or the new collection, never a gap. An
empty collection is a valid result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .store import Warehouse


def publish_documents(warehouse: Warehouse, df: DataFrame, collection: str) -> str:
    """Replace ``pub.<collection>`` with the rows of ``df`` (nested columns kept)."""
    return warehouse.replace(df, "pub", collection)


def publish_counted(warehouse: Warehouse, df: DataFrame, collection: str) -> int:
    """As :func:`publish_documents`, returning the number of documents published."""
    return warehouse.replace_counted(df, "pub", collection)[1]


def publish_json(warehouse: Warehouse, df: DataFrame, collection: str, path: str | None = None) -> str:
    """Also write the collection as JSON lines (times as written by Spark) for external readers."""
    version = publish_documents(warehouse, df, collection)
    target = path or f"{warehouse.path('pub', collection)}/json/v={version}"
    df.write.mode("errorifexists").json(target)
    return version


def publish_all(warehouse: Warehouse, collections: dict[str, DataFrame], concurrency: int = 4) -> list[tuple[str, int]]:
    """Publish several independent collections; returns ``(pub.<name>, documents)`` in the
    order given.

    Each collection is still swapped in on its own once complete. The writes are submitted from
    up to ``concurrency`` threads, so Spark runs their jobs side by side and small collections
    do not leave the cluster idle while they wait their turn.
    """
    from concurrent.futures import ThreadPoolExecutor

    names = list(collections)
    if concurrency <= 1 or len(names) <= 1:
        return [(f"pub.{n}", publish_counted(warehouse, collections[n], n)) for n in names]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        counts = list(pool.map(lambda n: publish_counted(warehouse, collections[n], n), names))
    return [(f"pub.{n}", c) for n, c in zip(names, counts)]
