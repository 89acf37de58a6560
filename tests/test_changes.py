"""Snapshot diff, refresh decision and incremental application."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from depotline.operators.changes import apply_changes, change_set, full_refresh, refresh_decision, schema_drift
from depotline.plans.replication import sync_replica
from depotline.sources.store import Warehouse

SCHEMA = "id long, a string, b string"

TARGET = [(1, "x", "y"), (2, "x", "y"), (3, "x", "y"), (5, "1", "23"), (6, None, "y"), (7, None, None)]
SOURCE = [(1, "x", "y"), (2, "x", "z"), (4, "x", "y"), (5, "12", "3"), (6, "", "y"), (7, None, None)]


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(TARGET, SCHEMA)


def test_change_types(frames):
    src, tgt = frames
    got = {r.id: r.change_type for r in change_set(src, tgt, ["id"]).collect()}
    assert got == {2: "changed", 3: "deleted", 4: "new", 5: "changed", 6: "changed"}


def test_swapping_sides_swaps_new_and_deleted(frames):
    src, tgt = frames
    got = {r.id: r.change_type for r in change_set(tgt, src, ["id"]).collect()}
    assert got == {2: "changed", 3: "new", 4: "deleted", 5: "changed", 6: "changed"}


def test_threshold(frames):
    src, tgt = frames
    changes = change_set(src, tgt, ["id"])
    at = refresh_decision(changes, threshold=4).first()
    below = refresh_decision(changes, threshold=5).first()
    assert (at.n_new, at.n_deleted, at.n_changed, at.mode, at.reason) == (1, 1, 3, "full", "threshold")
    assert (below.mode, below.reason) == ("incremental", "none")
    assert refresh_decision(changes, threshold=None).first().mode == "incremental"
    assert refresh_decision(changes, target_exists=False).first().reason == "no_target"
    assert refresh_decision(changes, schema_matches=False).first().reason == "schema_drift"


def test_repeated_rows_do_not_change_the_set(spark):
    src = spark.createDataFrame([(1, "x", "y"), (1, "x", "y"), (1, "q", None)], SCHEMA)
    tgt = spark.createDataFrame([(1, "q", None), (1, "x", "y")], SCHEMA)
    assert change_set(src, tgt, ["id"]).count() == 0


def _random_frames(spark, seed):
    rng = random.Random(seed)
    tgt, src = [], []
    for key in range(40):
        rows = [(key, rng.choice(["a", "b", None]), rng.choice(["c", "", None])) for _ in range(rng.randrange(0, 4))]
        tgt.extend(rows)
        fate = rng.random()
        if fate < 0.6:
            src.extend(rows)
        elif fate < 0.85:
            src.extend((key, rng.choice(["a", "z"]), "c") for _ in range(rng.randrange(1, 3)))
    src.extend((100 + k, "n", None) for k in range(rng.randrange(0, 5)))
    return spark.createDataFrame(src, SCHEMA), spark.createDataFrame(tgt, SCHEMA)


def _distinct_sets(rows):
    out = {}
    for r in rows:
        out.setdefault(r[0], set()).add(tuple(r))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_apply_reproduces_source_and_is_idempotent(spark, seed):
    src, tgt = _random_frames(spark, seed)
    changes = change_set(src, tgt, ["id"])
    result = apply_changes(tgt, src, changes, ["id"])
    assert _distinct_sets(result.collect()) == _distinct_sets(src.collect())
    assert change_set(src, result, ["id"]).count() == 0
    full = full_refresh(tgt, src, ["id"])
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, src.collect()))


@pytest.mark.parametrize("seed", [4, 5])
def test_retaining_keeps_deleted_groups(spark, seed):
    src, tgt = _random_frames(spark, seed)
    changes = change_set(src, tgt, ["id"])
    inc = apply_changes(tgt, src, changes, ["id"], propagate_deletes=False)
    full = full_refresh(tgt, src, ["id"], propagate_deletes=False)
    assert _distinct_sets(inc.collect()) == _distinct_sets(full.collect())
    src_ids = {r.id for r in src.collect()}
    gone = [tuple(r) for r in tgt.collect() if r.id not in src_ids]
    assert Counter(t for t in map(tuple, inc.collect()) if t[0] not in src_ids) == Counter(gone)
    again = apply_changes(inc, src, change_set(src, inc, ["id"]), ["id"], propagate_deletes=False)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, inc.collect()))


def test_sync_replica_modes_give_same_rows(spark):
    src, tgt = _random_frames(spark, 9)
    results = {}
    for threshold in (1, None):
        wh = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir") + f"/sync_modes_{threshold}")
        first = sync_replica(wh, "t", tgt, ["id"], threshold=threshold)
        assert first.mode == "full" and first.reason == "no_target"
        out = sync_replica(wh, "t", src, ["id"], threshold=threshold)
        assert out.mode == ("full" if threshold == 1 else "incremental")
        results[threshold] = _distinct_sets(wh.read("ods", "t").collect())
        audit = wh.read_appended("logger", "sync_audit").collect()
        assert len(audit) == 2
        assert wh.freshness().where("dataset = 't'").count() == 1
    assert results[1] == results[None] == _distinct_sets(src.collect())


def test_sync_replica_new_source_column_forces_full_refresh_and_keeps_history(spark):
    wh = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir") + "/sync_drift")
    old = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "id string, v int")
    first = sync_replica(wh, "t", old, ["id"], propagate_deletes=False)
    assert first.reason == "no_target" and first.n_new == 2 and first.rows_after == 3
    # the source gains a column and loses id 'b'
    new = spark.createDataFrame([("a", 1, "x"), ("c", 3, None)], "id string, v int, w string")
    out = sync_replica(wh, "t", new, ["id"], propagate_deletes=False)
    assert (out.mode, out.reason) == ("full", "schema_drift")
    assert (out.n_new, out.n_deleted, out.n_changed) == (1, 1, 0)
    rows = sorted(map(tuple, wh.read("ods", "t").collect()), key=str)
    assert rows == sorted([("a", 1, "x"), ("c", 3, None), ("b", 2, None), ("b", 2, None)], key=str)
    # the saved column list now matches, so an unchanged rerun is incremental and changes nothing
    again = sync_replica(wh, "t", new, ["id"], propagate_deletes=False)
    assert again.mode == "incremental" and (again.n_new, again.n_changed) == (0, 0)
    assert sorted(map(tuple, wh.read("ods", "t").collect()), key=str) == rows


def test_incremental_sync_rewrites_only_touched_buckets(spark):
    wh = Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir") + "/sync_buckets")
    rows = [(f"k{i}", i % 7, None if i % 5 == 0 else f"v{i}") for i in range(200)] + [("k1", 1, "v1")]
    old = spark.createDataFrame(rows, "id string, a int, b string")
    first = sync_replica(wh, "t", old, ["id"], buckets=16)
    before = wh.manifest("ods", "t")
    assert first.mode == "full" and before["buckets"] == 16 and len(before["parts"]) > 8
    assert first.rows_after == 201
    # one key edited, one deleted, one added
    edited = [r for r in rows if r[0] not in ("k3", "k4")] + [("k3", 99, "changed"), ("new", 0, None)]
    new = spark.createDataFrame(edited, "id string, a int, b string")
    out = sync_replica(wh, "t", new, ["id"], buckets=16)
    assert out.mode == "incremental" and (out.n_new, out.n_deleted, out.n_changed) == (1, 1, 1)
    after = wh.manifest("ods", "t")
    rewritten = {b for b, (v, _n) in after["parts"].items() if v == out.version}
    carried = {b: p for b, p in after["parts"].items() if b not in rewritten}
    assert 1 <= len(rewritten) <= 3
    assert all(before["parts"][b] == p for b, p in carried.items())
    got = sorted(map(tuple, wh.read("ods", "t").collect()), key=str)
    assert got == sorted(edited, key=str)
    assert out.rows_after == len(edited)
    # nothing changed: no bucket is rewritten and the rows stay
    same = sync_replica(wh, "t", new, ["id"], buckets=16)
    assert same.mode == "incremental" and wh.manifest("ods", "t")["parts"] == after["parts"]
    assert same.rows_after == len(edited)


def test_hot_key_bucket_is_written_by_several_tasks(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    wh = Warehouse(spark, str(tmp_path))
    # one key holds a third of the rows
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), (F.col("id") * 2).alias("v")
    )
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        version, rows = wh.replace_bucketed(df, "ods", "hot", ["k"], 8)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    parts = wh.manifest("ods", "hot")["parts"]
    hot = max(parts, key=lambda b: parts[b][1])
    assert rows == 300_000 and parts[hot][1] > 100_000
    files = [f for f in os.listdir(tmp_path / "ods" / "hot" / f"v={version}" / f"_bucket={hot}") if f.endswith(".parquet")]
    assert len(files) > 1
    assert wh.read("ods", "hot").count() == 300_000


def test_schema_drift_lists(spark):
    cur = spark.createDataFrame([("a", "bigint"), ("b", "string"), ("c", "int")], "name string, type string")
    saved = spark.createDataFrame([("a", "bigint"), ("b", "VARCHAR(20)"), ("d", "int")], "name string, type string")
    got = {tuple(r) for r in schema_drift(cur, saved).collect()}
    assert got == {("b", "string", "varchar(20)", "retyped"), ("c", "int", None, "added"), ("d", None, "int", "removed")}
    assert schema_drift(cur, cur).count() == 0


def test_every_edit_of_any_column_is_found(spark):
    columns = "k int, i int, s string, t string, d decimal(10,2), at timestamp_ntz, f double, b boolean, a array<string>"
    row = (1, 0, "x", None, Decimal("1.00"), datetime(2024, 1, 1), 0.0, False, ["x", None])
    edits = {
        "i": [None, 1], "s": [None, "", "x "], "t": ["", "x"], "d": [None, Decimal("0.00")], "at": [None, datetime(2024, 1, 1, 0, 0, 0, 1)],
        "f": [None, 1e-300], "b": [None, True], "a": [None, [], [None, "x"], ["x"], ["x", ""]],
    }
    names = ["k", *edits]
    edited = [row[: names.index(name)] + (value,) + row[names.index(name) + 1 :] for name, values in edits.items() for value in values]
    edited.append(row[:2] + (None, "x") + row[4:])  # a value and a NULL swapped
    edited.append(row)
    before = spark.createDataFrame([(k, *row[1:]) for k in range(len(edited))], columns)
    after = spark.createDataFrame([(k, *values[1:]) for k, values in enumerate(edited)], columns)
    found = {tuple(r) for r in change_set(after, before, ["k"]).collect()}
    assert found == {(k, "changed") for k in range(len(edited) - 1)}
