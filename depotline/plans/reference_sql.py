"""Reference SQL (DuckDB dialect) that states independently what some datasets contain.

Each ``sql/<dataset>.sql`` file computes the dataset of the same name over views named after the
source tables. Tests run the SQL in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
