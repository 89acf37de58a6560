"""Session helpers: a local session for tests and tools, and shared-storage locations.

Jobs never invent machine-local folders. Checkpoints go to the directory the cluster names in
``spark.checkpoint.dir`` (read from the session); tables go under the session's
``spark.sql.warehouse.dir``. Only where the checkpoint directory is unset does a job set one,
below the warehouse, which is shared storage on a cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WAREHOUSE_SUBDIR = "depotline"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "depotline") -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of this library's tables, below the session's warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/" + WAREHOUSE_SUBDIR


def checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """The session's checkpoint directory; set below ``fallback_root`` only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = fallback_root or warehouse_root(spark)
    sc.setCheckpointDir(root.rstrip("/") + "/_checkpoints")
    return sc.getCheckpointDir()


def stream_checkpoint(spark: SparkSession, target_root: str, name: str) -> str:
    """Checkpoint location of stream ``name`` writing below ``target_root``.

    It lies below the cluster's ``spark.checkpoint.dir`` itself (not the per-application folder
    Spark creates there), else below ``target_root``, so a restarted application finds its
    offsets and state again. The path includes a tag of ``target_root``: a stream writing to
    another warehouse starts from its own progress, never from one that belongs to tables it
    cannot see.
    """
    tag = hashlib.sha1(target_root.encode()).hexdigest()[:10]
    base = spark.conf.get("spark.checkpoint.dir", None) or target_root.rstrip("/") + "/_checkpoints"
    return f"{base.rstrip('/')}/streams/{tag}/{name}"


def reliable_checkpoint(df, spark: SparkSession | None = None):
    """Materialise ``df`` in the shared checkpoint directory and cut its lineage."""
    spark = spark or df.sparkSession
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)
