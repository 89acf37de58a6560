"""Warehouse tables on shared storage with whole-version commits.

A table ``<root>/<layer>/<name>`` holds version folders ``v=<version>`` and a commit log
``_commits`` with one empty marker file per committed version, named after it. A write first
materialises the complete new version, then creates its marker; readers take the newest marked
version. So a table can be rebuilt from its own contents, a failed write leaves the previous
version in place, and a published collection is replaced only once its successor is complete.
Markers are created and listed through the warehouse's Hadoop file system, which costs one
file-system call instead of a Spark job per commit or look-up. Append-only tables (audit
trails) are plain Parquet folders written in append mode.

Keyed replicas are *bucketed*: rows are spread over a fixed number of buckets by a hash of their
key, each bucket is a folder, and the commit marker holds a manifest naming the version folder
that holds each bucket, with its row count and the table's schema. An incremental refresh then
writes only the buckets its changed keys fall into and carries every other bucket over by
reference, so its cost follows the size of the change, not of the table; the commit is still a
single marker, so readers see the old or the new table, never a mix.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import warehouse_root


BUCKET_COLUMN = "_bucket"


def bucket_of(keys: Sequence[str], buckets: int):
    """The bucket of each row: a hash of its key columns modulo ``buckets`` (NULL keys included)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _new_version() -> str:
    """Version names sort in commit-time order: nanoseconds, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class ConcurrentUpdateError(RuntimeError):
    """A table got a new version while an update of some of its buckets was being written."""


class Warehouse:
    """Layered store (``ods`` replicas, ``dwd`` facts, ``pub`` published documents, ``meta``)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _commits(self, layer: str, name: str) -> str:
        return self.path(layer, name) + "/_commits"

    # --- file system ---------------------------------------------------------------------------

    def _fs_path(self, path: str):
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(sc._jsc.hadoopConfiguration())

    def _path_exists(self, path: str) -> bool:
        """Whether ``path`` exists (asked of the file system, so a missing table is not a failed query)."""
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def has_rows_table(self, layer: str, name: str) -> bool:
        """Whether an append-only table has been written."""
        return self._path_exists(self.path(layer, name))

    def _mark_committed(self, layer: str, name: str, version: str, manifest: dict | None = None) -> None:
        p, fs = self._fs_path(f"{self._commits(layer, name)}/{version}")
        out = fs.create(p, False)  # fails rather than overwrite an existing marker
        try:
            if manifest is not None:
                out.write(bytearray(json.dumps(manifest).encode("utf-8")))
        finally:
            out.close()

    def manifest(self, layer: str, name: str, version: str | None = None) -> dict | None:
        """The bucket manifest of the current (or given) version; None for a whole-folder table."""
        version = version or self.current_version(layer, name)
        if version is None:
            return None
        p, fs = self._fs_path(f"{self._commits(layer, name)}/{version}")
        if fs.getFileStatus(p).getLen() == 0:
            return None
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    # --- versions --------------------------------------------------------------------------------

    def current_version(self, layer: str, name: str) -> str | None:
        """The newest committed version, or None if the table was never committed."""
        p, fs = self._fs_path(self._commits(layer, name))
        if not fs.exists(p):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(p)]
        versions = [n for n in names if not n.startswith((".", "_"))]
        return max(versions) if versions else None

    def tables(self, layer: str) -> list[str]:
        """The names of the tables in a layer, in order."""
        p, fs = self._fs_path(f"{self.root}/{layer}")
        return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        version = self.current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version under {self.root}")
        m = self.manifest(layer, name, version)
        if m is None:
            return self.spark.read.parquet(f"{self.path(layer, name)}/v={version}")
        return self._read_parts(layer, name, m, m["parts"])

    def read_buckets(self, layer: str, name: str, buckets: Iterable[int]) -> DataFrame:
        """Only the rows of the given buckets of a bucketed table (their folders alone are read)."""
        m = self.manifest(layer, name)
        if m is None:
            raise ValueError(f"table {layer}.{name} is not bucketed")
        wanted = {str(b) for b in buckets}
        return self._read_parts(layer, name, m, {b: v for b, v in m["parts"].items() if b in wanted})

    def _read_parts(self, layer: str, name: str, m: dict, parts: dict) -> DataFrame:
        schema = T.StructType.fromJson(m["schema"])
        paths = [f"{self.path(layer, name)}/v={ver}/{BUCKET_COLUMN}={b}" for b, (ver, _rows) in sorted(parts.items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's next version and commit it; returns the version."""
        return self.replace_counted(df, layer, name, partition_by)[0]

    def replace_counted(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None
    ) -> tuple[str, int]:
        """As :meth:`replace`, also returning the number of rows written (counted while writing)."""
        version = _new_version()
        observed = Observation(f"rows_{version}")
        df = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(layer, name)}/v={version}")
        self._mark_committed(layer, name, version)
        return version, int(observed.get.get("rows", 0))

    # --- bucketed tables ---------------------------------------------------------------------------

    def _write_buckets(self, df: DataFrame, layer: str, name: str, keys: Sequence[str], buckets: int):
        """Write ``df`` into a new version folder, one sub-folder per bucket; returns the version
        and the row count of each bucket written.

        Rows are rebalanced by bucket before the write: adaptive execution gathers small buckets
        into few files and splits a bucket that holds a large share of the rows (a hot key) over
        several tasks, so no single task writes it whole.
        """
        version = _new_version()
        out = f"{self.path(layer, name)}/v={version}"
        b = bucket_of(keys, buckets)
        df.withColumn(BUCKET_COLUMN, b).hint("rebalance", BUCKET_COLUMN).write.mode("errorifexists").partitionBy(
            BUCKET_COLUMN
        ).parquet(out)
        p, fs = self._fs_path(out)
        written = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        if not any(n.startswith(BUCKET_COLUMN + "=") for n in written):
            return version, {}
        with_bucket = T.StructType(df.schema.fields + [T.StructField(BUCKET_COLUMN, T.IntegerType())])
        counts = self.spark.read.schema(with_bucket).parquet(out).groupBy(BUCKET_COLUMN).count().collect()
        return version, {str(r[0]): int(r[1]) for r in counts}

    def replace_bucketed(
        self, df: DataFrame, layer: str, name: str, keys: Sequence[str], buckets: int
    ) -> tuple[str, int]:
        """Write ``df`` as the table's next version, bucketed by ``keys``; returns the version and
        the number of rows."""
        version, counts = self._write_buckets(df, layer, name, keys, buckets)
        manifest = {
            "keys": list(keys), "buckets": buckets, "schema": df.schema.jsonValue(),
            "parts": {b: [version, n] for b, n in counts.items()},
        }
        self._mark_committed(layer, name, version, manifest)
        return version, sum(counts.values())

    def update_buckets(self, df: DataFrame, layer: str, name: str, touched: Iterable[int]) -> tuple[str, int]:
        """Replace the ``touched`` buckets of a bucketed table with the rows of ``df`` (which must
        hold every row those buckets are to contain, and only those) and carry the other buckets
        over; returns the new version and the table's row count."""
        base = self.current_version(layer, name)
        m = self.manifest(layer, name, base)
        if m is None:
            raise ValueError(f"table {layer}.{name} is not bucketed")
        touched = {int(b) for b in touched}
        rows = df.where(bucket_of(m["keys"], m["buckets"]).isin(*touched)) if touched else df.limit(0)
        version, counts = self._write_buckets(rows, layer, name, m["keys"], m["buckets"])
        parts = {b: v for b, v in m["parts"].items() if int(b) not in touched}
        parts.update({b: [version, n] for b, n in counts.items()})
        if self.current_version(layer, name) != base:
            raise ConcurrentUpdateError(f"{layer}.{name} was changed by another job; run the update again")
        self._mark_committed(layer, name, version, {**m, "parts": parts})
        return version, sum(n for _v, n in parts.values())

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append rows, by name, to an append-only table.

        Each append has a folder of its own, so jobs that append at the same time never share the
        writer's temporary files.
        """
        df.write.parquet(f"{self.path(layer, name)}/{_new_version()}")

    def read_appended(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    # --- freshness stamps ------------------------------------------------------------------------

    FRESHNESS_SCHEMA = T.StructType(
        [T.StructField("dataset", T.StringType()), T.StructField("refreshed_at", T.TimestampNTZType())]
    )

    def stamp_freshness(self, dataset: str, as_of: datetime | None = None) -> None:
        """Record that ``dataset`` was refreshed; one appended row, no rewrite of earlier stamps."""
        stamp = self.spark.createDataFrame([(dataset, as_of or datetime.now())], self.FRESHNESS_SCHEMA)
        self.append(stamp.coalesce(1), "meta", "freshness")

    # Sync audit rows double as freshness stamps (when flagged ``stamped``), so a sync appends one
    # row, not two.
    AUDIT_TABLE = ("logger", "sync_audit")
    _AUDIT_STAMP_SCHEMA = T.StructType(
        [
            T.StructField("dataset", T.StringType()),
            T.StructField("synced_at", T.TimestampNTZType()),
            T.StructField("stamped", T.BooleanType()),
        ]
    )

    def freshness(self) -> DataFrame:
        """One row per dataset: its latest refresh time, from stamps and stamped sync audit rows."""
        parts = []
        if self.has_rows_table("meta", "freshness"):
            parts.append(self.read_appended("meta", "freshness", self.FRESHNESS_SCHEMA))
        if self.has_rows_table(*self.AUDIT_TABLE):
            audit = self.read_appended(*self.AUDIT_TABLE, self._AUDIT_STAMP_SCHEMA)
            parts.append(audit.where(F.col("stamped")).select("dataset", F.col("synced_at").alias("refreshed_at")))
        if not parts:
            return self.spark.createDataFrame([], self.FRESHNESS_SCHEMA)
        stamps = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return stamps.groupBy("dataset").agg(F.max("refreshed_at").alias("refreshed_at"))
