"""Enrichment joins and filter helpers on small hand-built rows with NULL and repeated keys."""

from datetime import datetime

from pyspark.sql import functions as F

from depotline.functions.text import filter_values, surrogate_key
from depotline.functions.time import rolling_since
from depotline.operators.enrich import (
    Lookup,
    exists_child,
    expand_lines,
    inherit_version,
    join_matching,
    lookup_chain,
    resolve_bridge,
    sql_transform,
    union_dimensions,
)

from .conftest import rows_of

T1, T2, T3 = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)


def headers(spark):
    # header 10 is listed twice with different versions; header 30 has no lines
    return spark.createDataFrame(
        [(10, "alice", T1), (10, "alice", T2), (20, None, T1), (30, "carol", T3)],
        "id long, owner string, modified_at timestamp_ntz",
    )


def lines(spark):
    # line 4 names no header, line 5 a header that does not exist
    return spark.createDataFrame(
        [(1, 10, "w1"), (2, 10, None), (3, 20, "w2"), (4, None, "w3"), (5, 99, "w1")],
        "line_id long, header_id long, worker string",
    )


def test_inherit_version_takes_latest_and_keeps_orphans(spark):
    out = inherit_version(lines(spark), headers(spark), "header_id").select("line_id", "header_modified_at")
    assert rows_of(out.collect()) == rows_of([(1, T2), (2, T2), (3, T1), (4, None), (5, None)])


def test_lookup_chain_follows_added_columns(spark):
    people = spark.createDataFrame(
        [("alice", "team a", 1), ("alice", "team b", 2), ("bob", "team c", 1)],
        "name string, team string, rev int",
    )
    steps = [
        Lookup(headers(spark), "header_id", "id", {"owner": "owner"}),
        Lookup(people, "owner", "name", {"team": "owner_team"}, order="rev"),
    ]
    out = lookup_chain(lines(spark), steps).select("line_id", "owner", "owner_team")
    expected = [(1, "alice", "team b"), (2, "alice", "team b"), (3, None, None), (4, None, None), (5, None, None)]
    assert rows_of(out.collect()) == rows_of(expected)


def test_resolve_bridge_keeps_orphans(spark):
    bridge = spark.createDataFrame([(1, "unit x"), (5, "unit y"), (7, "unit z"), (None, "unit n")],
                                   "line_id long, unit string")
    out = resolve_bridge(bridge, lines(spark), "line_id", "line_id", "header_id").select("unit", "document_id")
    assert rows_of(out.collect()) == rows_of([("unit x", 10), ("unit y", 99), ("unit z", None), ("unit n", None)])


def test_exists_child_once_per_parent(spark):
    out = exists_child(headers(spark), lines(spark), "id", "header_id", F.col("worker").isNotNull())
    assert rows_of(out.select("id", "modified_at").collect()) == rows_of([(10, T1), (10, T2), (20, T1)])


def test_expand_lines_is_inner(spark):
    h = headers(spark).where(F.col("modified_at") == T1)
    out = expand_lines(h, lines(spark), "id", "header_id", F.col("worker").isNotNull(), ["line_id", "worker"])
    assert rows_of(out.select("id", "line_id", "worker").collect()) == rows_of([(10, 1, "w1"), (20, 3, "w2")])


def test_join_matching_keeps_unmatched(spark):
    out = join_matching(lines(spark), headers(spark).where(F.col("modified_at") == T1), "header_id", "id",
                        F.col("owner").isNotNull(), {"owner": "owner"})
    assert rows_of(out.select("line_id", "owner").collect()) == rows_of(
        [(1, "alice"), (2, "alice"), (3, None), (4, None), (5, None)]
    )


def test_union_dimensions_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "code int, label string")
    b = spark.createDataFrame([("y", 2, True)], "label string, code int, paid boolean")
    out = union_dimensions(a, b)
    assert rows_of(out.select("code", "label", "paid").collect()) == rows_of([(1, "x", None), (1, "x", None), (2, "y", True)])


def test_sql_transform_over_frames(spark):
    out = sql_transform(spark, "SELECT count(*) AS n FROM {l} WHERE header_id = :h", {"h": 10}, l=lines(spark))
    assert out.collect()[0]["n"] == 2


def test_surrogate_key_separates_parts(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "3"), ("", "3")], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b", null_text="<null>")).collect()]
    assert len(set(keys)) == 4
    plain = [r[0] for r in df.select(surrogate_key("a", "b", sep="")).collect()]
    assert plain[0] == plain[1] and plain[2] == plain[3]


def test_filter_values_null_never_passes_exclusion(spark):
    df = spark.createDataFrame([("A",), ("B",), ("C",), (None,)], "s string")
    assert sorted(r[0] for r in df.where(filter_values("s", exclude=["A"])).collect()) == ["B", "C"]
    assert sorted(r[0] for r in df.where(filter_values("s", include=["A", "C"])).collect()) == ["A", "C"]
    assert df.where(filter_values("s", include=["A", "B"], exclude=["B"])).count() == 1


def test_rolling_since_keeps_time_of_day_and_future(spark):
    as_of = datetime(2024, 12, 20, 12, 0)
    df = spark.createDataFrame(
        [(datetime(2022, 12, 20, 11, 59),), (datetime(2022, 12, 20, 12, 0),), (datetime(2025, 1, 5),)],
        "t timestamp_ntz",
    )
    assert df.where(rolling_since(F.col("t"), as_of, months=24)).count() == 2
    assert df.where(rolling_since(F.col("t"), as_of, days=30)).count() == 1
