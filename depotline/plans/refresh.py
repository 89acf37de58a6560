"""The scheduled refresh: every extract, then every analysis, in dependency order.

Dependencies are expressed by call order: the analyses read the source tables, and run only
after the extracts of their inputs have finished. A failing step is recorded and stops the
steps that depend on it instead of letting them publish from stale data.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import DEFAULT_AS_OF
from . import defects, extracts, permits, proposals, replication, wire

# (step, function, steps it depends on)
STEPS: tuple[tuple[str, Callable, tuple[str, ...]], ...] = (
    ("extract_staff", extracts.extract_staff, ()),
    ("extract_holiday_overrides", extracts.extract_holiday_overrides, ()),
    ("extract_defect_reports", extracts.extract_defect_reports, ()),
    ("extract_defect_treatments", extracts.extract_defect_treatments, ()),
    ("extract_proposals", extracts.extract_proposals, ()),
    ("extract_permits", extracts.extract_permits, ()),
    ("extract_work_reports", replication.extract_work_reports, ()),
    ("extract_workflow_log", extracts.extract_workflow_log, ()),
    ("extract_workflow_instances", extracts.extract_workflow_instances, ()),
    ("defect_sla_publish", defects.defect_sla_publish,
     ("extract_staff", "extract_holiday_overrides", "extract_defect_reports", "extract_defect_treatments")),
    ("contractor_dashboard_publish", permits.contractor_dashboard_publish, ("extract_permits", "extract_staff")),
    ("improvement_scorecard", proposals.improvement_scorecard, ("extract_staff",)),
    ("wire_label_sheets", wire.wire_label_sheets, ()),
)


def run_once(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One refresh of every step; returns ``(step, status, seconds, rows, started_at)`` rows."""
    status: dict[str, str] = {}
    out = []
    for step, fn, needs in STEPS:
        started = datetime.now()
        t0 = time.time()
        if any(status.get(n) != "ok" for n in needs):
            status[step] = "skipped"
            out.append((step, "skipped", 0.0, None, started))
            continue
        try:
            kwargs = {"as_of": as_of} if "as_of" in fn.__code__.co_varnames[: fn.__code__.co_argcount] else {}
            result = fn(spark, base, **kwargs)
            rows = result.count()
            status[step] = "ok"
            out.append((step, "ok", time.time() - t0, rows, started))
        except Exception as exc:  # a failed step is reported, and its dependants are skipped
            status[step] = "failed"
            out.append((step, f"failed: {type(exc).__name__}", time.time() - t0, None, started))
    return spark.createDataFrame(out, "step string, status string, seconds double, rows long, started_at timestamp_ntz")


def refresh_all(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The scheduled run of every extract and analysis, once."""
    return run_once(spark, base, as_of)


def refresh_forever(spark: SparkSession, base: str, every_seconds: float = 300.0, rounds: int | None = None) -> None:
    """Repeat :func:`run_once`; a run starts ``every_seconds`` after the previous one started,
    or right after it if it overran, so two runs never overlap."""
    n = 0
    while rounds is None or n < rounds:
        t0 = time.time()
        run_once(spark, base, datetime.now()).collect()
        n += 1
        time.sleep(max(0.0, every_seconds - (time.time() - t0)))
