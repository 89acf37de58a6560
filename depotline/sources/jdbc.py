"""Remote databases over JDBC: reads, whole-table replacement and transactional group sync.

Spark's JDBC writer only appends or overwrites, so changes that must be atomic on the remote
side go through staging tables: Spark writes the new rows (and the keys to remove) to staging
tables in parallel, then one short transaction on the remote database applies them. The caller
supplies ``connect``, a function returning a DB-API connection to the same database, for those
statements; no data passes through it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import DEFAULT_THRESHOLD, change_set, refresh_decision
from ..session import reliable_checkpoint

# Statement to rename a table, per dialect.
RENAME_SQL = {
    "ansi": "ALTER TABLE {old} RENAME TO {new}",
    "postgresql": "ALTER TABLE {old} RENAME TO {new}",
    "oracle": "ALTER TABLE {old} RENAME TO {new}",
    "mysql": "RENAME TABLE {old} TO {new}",
    "derby": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{new}'",
}

IN_LIST_CHUNK = 1000  # Oracle's limit on the number of values in one IN list
BROADCAST_KEY_BOUND = 100_000  # largest proven key count that is broadcast for a semi-join


def jdbc_scan(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Read a query (in the source's own dialect) or a table, in parallel when a numeric
    partition column or a list of predicates is given."""
    props = dict(properties or {})
    source = f"({query}) q" if query is not None else table
    if predicates:
        return spark.read.jdbc(url, source, predicates=list(predicates), properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url, source, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, source, properties=props)


def sql_literal(value) -> str:
    """A SQL literal for a key value; quotes in strings are doubled."""
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def key_predicates(column: str, values: Sequence, chunk: int = IN_LIST_CHUNK) -> list[str]:
    """``column IN (...)`` predicates of at most ``chunk`` escaped values each, one per read
    partition. Used only for key lists bounded by the refresh threshold."""
    values = list(values)
    return [
        f"{column} IN ({', '.join(sql_literal(v) for v in values[i:i + chunk])})" for i in range(0, len(values), chunk)
    ]


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               batchsize: int = 10000) -> None:
    """Write rows by name; no index or row-number column is added."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    df.write.jdbc(url, table, mode=mode, properties=props)


def remote_columns(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> list[tuple[str, str]]:
    """``(name, type)`` of a remote table as Spark reads it (only the schema is fetched)."""
    schema = spark.read.jdbc(url, table, properties=dict(properties or {})).schema
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _run(connect: Callable, statements: Sequence[str]) -> None:
    con = connect()
    try:
        cur = con.cursor()
        for s in statements:
            cur.execute(s)
        con.commit()
    except Exception:
        con.rollback()
        raise
    finally:
        con.close()


def replace_remote_table(
    df: DataFrame, url: str, table: str, connect: Callable, properties: dict | None = None, dialect: str = "ansi",
    table_exists: bool = True,
) -> None:
    """Replace a remote table whole: the new copy is written completely to a staging table
    first, then the old table is dropped and the staging table renamed in one transaction."""
    staging = f"{table}_stage_{uuid.uuid4().hex[:8]}"
    jdbc_write(df, url, staging, mode="overwrite", properties=properties)
    statements = ([f"DROP TABLE {table}"] if table_exists else []) + [
        RENAME_SQL[dialect].format(old=staging, new=table)
    ]
    _run(connect, statements)


def copy_remote_table(
    spark: SparkSession,
    source_url: str,
    query: str,
    target_url: str,
    target_table: str,
    connect: Callable,
    source_properties: dict | None = None,
    target_properties: dict | None = None,
    dialect: str = "ansi",
    table_exists: bool = True,
    **scan_options,
) -> None:
    """Full copy between two databases: read ``query`` on the source (in parallel when
    ``scan_options`` name a partition column or predicates) and replace the target table whole."""
    df = jdbc_scan(spark, source_url, query=query, properties=source_properties, **scan_options)
    replace_remote_table(df, target_url, target_table, connect, target_properties, dialect, table_exists)


def sync_remote(
    spark: SparkSession,
    url: str,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    connect: Callable,
    saved_columns: Sequence[tuple[str, str]] | None,
    properties: dict | None = None,
    threshold: int | None = DEFAULT_THRESHOLD,
    dialect: str = "ansi",
) -> dict:
    """Bring a remote table up to ``source``, replacing changed key groups whole.

    The remote columns are checked against ``saved_columns`` (those of its last full load)
    before anything is written; drift, a missing list or too many changes give a full
    replacement. Otherwise the keys to remove and the rows to insert go to staging tables and
    one transaction deletes and inserts, so a failed run leaves the table as it was.
    Returns the decision row as a dict.
    """
    keys = list(keys)
    current = remote_columns(spark, url, table, properties)
    drifted = saved_columns is None or sorted(current) != sorted(saved_columns)
    target = jdbc_scan(spark, url, table=table, properties=properties)
    changes = reliable_checkpoint(change_set(source, target, keys), spark)
    decision = refresh_decision(changes, threshold, True, not drifted).first().asDict()
    if decision["mode"] == "full":
        replace_remote_table(source, url, table, connect, properties, dialect)
        return decision
    tag = uuid.uuid4().hex[:8]
    keys_stage, rows_stage = f"{table}_keys_{tag}", f"{table}_rows_{tag}"
    touched = changes.where(F.col("change_type").isin("deleted", "changed")).select(*keys)
    fetched = changes.where(F.col("change_type").isin("new", "changed")).select(*keys)
    jdbc_write(touched, url, keys_stage, "overwrite", properties)
    if threshold is not None and threshold <= BROADCAST_KEY_BOUND:
        fetched = F.broadcast(fetched)  # incremental mode proves fewer than `threshold` keys
    jdbc_write(source.join(fetched, keys, "left_semi"), url, rows_stage, "overwrite", properties)
    match = " AND ".join(f"{table}.{k} = s.{k}" for k in keys)
    cols = ", ".join(source.columns)
    _run(
        connect,
        [
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {keys_stage} s WHERE {match})",
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {rows_stage}",
            f"DROP TABLE {keys_stage}",
            f"DROP TABLE {rows_stage}",
        ],
    )
    return decision


__all__ = [
    "copy_remote_table", "jdbc_scan", "jdbc_write", "key_predicates", "remote_columns", "replace_remote_table",
    "sql_literal", "sync_remote",
]
