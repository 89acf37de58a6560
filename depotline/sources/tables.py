"""Source tables of the factory systems, read with explicit schemas.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Reading with a declared schema
keeps column types stable and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()
_DEC = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "defect_reports": _schema(
        ("id", _L), ("ticket_no", _S), ("bill_status", _S), ("created_at", _TS), ("responded_at", _TS),
        ("project_short", _S), ("project", _S), ("reporter", _S), ("rectifier", _S), ("transferee", _S),
        ("responder", _S), ("description", _S), ("modified_at", _TS),
    ),
    "defect_treatments": _schema(
        ("id", _L), ("ticket_no", _S), ("bill_status", _S), ("created_at", _TS), ("rework_executor", _S),
        ("diagnostician", _S), ("component", _S), ("inherited_component", _S), ("cause", _S),
        ("responsible_unit", _S), ("record", _S), ("audited_at", _TS), ("modified_at", _TS),
    ),
    "flow_instances": _schema(
        ("id", _L), ("instance_id", _L), ("ticket_no", _S), ("entity", _S), ("process", _S), ("state", _S),
        ("root_id", _L), ("started_at", _TS),
    ),
    "flow_log": _schema(
        ("id", _L), ("instance_id", _L), ("ts", _TS), ("activity", _S), ("result", _S), ("operator_no", _S),
    ),
    "holiday_overrides": _schema(("id", _L), ("day", _D), ("is_rest", _B), ("swapped_with", _D), ("note", _S)),
    "staff": _schema(
        ("id", _L), ("employee_no", _S), ("name", _S), ("is_primary", _B), ("org_l1", _S), ("org_l2", _S),
        ("team", _S), ("left_on", _D), ("modified_at", _TS),
    ),
    "team_targets": _schema(("department", _S), ("team", _S), ("target", _L)),
    "permits": _schema(
        ("id", _L), ("bill_no", _S), ("bill_status", _S), ("work_status", _S), ("planned_start", _TS),
        ("company", _S), ("location", _S), ("work_type", _S), ("content", _S), ("project", _S), ("vehicle", _S),
        ("bay", _S), ("basis", _S), ("hazards", _S), ("contact_no", _S), ("applicant", _S), ("phone", _S),
        ("headcount", _I), ("submitted_at", _TS), ("modified_at", _TS),
    ),
    "proposals": _schema(
        ("id", _S), ("proposer_no", _S), ("co_proposers", _S), ("division", _S), ("status", _S), ("title", _S),
        ("submitted_at", _TS), ("modified_at", _TS),
    ),
    "wire_labels": _schema(
        ("id", _L), ("spec", _S), ("project", _S), ("creator", _S), ("upper", _S), ("lower", _S), ("seq", _L),
        ("modified_at", _TS),
    ),
    "wire_positions": _schema(("id", _L), ("creator", _S), ("position", _S), ("connector", _S), ("seq", _L)),
    "work_report_snaps": _schema(
        ("snap_no", _I), ("id", _S), ("worked_at", _TS), ("worker", _S), ("hours", _DEC), ("extra_hours", _DEC),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def table_files(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    """Where a stream finds a table's files: the folder, and the pattern of their names.

    A table is a folder of files or a single file; a missing one raises ``FileNotFoundError``.
    """
    sc, path = spark.sparkContext, table_path(base, name)
    at = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(sc._jsc.hadoopConfiguration())
    if not files.exists(at):
        raise FileNotFoundError(path)
    return (path, "*.parquet") if files.getFileStatus(at).isDirectory() else (base, f"{name}.parquet")


class Tables:
    """Lazy access to the source tables below one folder: ``Tables(spark, base).permits``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
