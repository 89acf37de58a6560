import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("depotline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def normalise(value):
    """Comparable form of a result value: floats rounded, decimals as floats, rows as tuples."""
    if isinstance(value, (float, Decimal)):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalise(tuple(value))
    return value


def sort_key(row):
    return tuple((v is None, repr(type(v)), repr(v)) for v in row)


def rows_of(rows):
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=sort_key)


def _split(row):
    """Exact part (non-float values) and float part of a normalised row."""
    exact, floats = [], []
    for v in row:
        (floats if isinstance(v, float) else exact).append(v)
    return tuple(exact), tuple(floats)


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-6):
    """Multiset equality of rows; floats compare within a tolerance."""
    import math
    from collections import defaultdict

    def groups(rows):
        g = defaultdict(list)
        for r in rows:
            exact, floats = _split(tuple(normalise(v) for v in r))
            g[exact].append(floats)
        return g

    a, e = groups(actual), groups(expected)
    assert sorted(a, key=sort_key) == sorted(e, key=sort_key)
    for k in a:
        fa = sorted(a[k], key=lambda t: tuple((x is None, x or 0.0) for x in t))
        fe = sorted(e[k], key=lambda t: tuple((x is None, x or 0.0) for x in t))
        assert len(fa) == len(fe)
        for x, y in zip(fa, fe):
            for u, v in zip(x, y):
                assert (u is None and v is None) or (
                    u is not None and v is not None and math.isclose(u, v, rel_tol=rel, abs_tol=abs_)
                ), (k, x, y)


__all__ = ["data_dir", "rows_of", "assert_same_rows", "date", "datetime"]
