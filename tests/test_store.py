"""The store under jobs that run at the same time."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from depotline.functions.text import decode_flag
from depotline.plans.wire import label_layout, position_layout
from depotline.sources.store import ConcurrentUpdateError, Warehouse


def _warehouse(spark, name):
    return Warehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}")


def test_appends_at_the_same_time_lose_nothing(spark):
    wh = _warehouse(spark, "append_test")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda k: wh.append(spark.range(k, k + 1), "logger", "events"), range(24)))
    assert sorted(r[0] for r in wh.read_appended("logger", "events").collect()) == list(range(24))


def test_overlapping_bucket_updates_are_refused(spark, monkeypatch):
    wh = _warehouse(spark, "update_test")
    wh.replace_bucketed(spark.range(10), "ods", "t", ["id"], 2)
    write = wh._write_buckets

    def write_while_another_job_commits(*args):
        monkeypatch.setattr(wh, "_write_buckets", write)
        wh.update_buckets(spark.range(5), "ods", "t", [0])
        return write(*args)

    monkeypatch.setattr(wh, "_write_buckets", write_while_another_job_commits)
    with pytest.raises(ConcurrentUpdateError):
        wh.update_buckets(spark.range(3), "ods", "t", [1])


def test_flags_outside_the_two_codes_are_null(spark):
    flags = spark.createDataFrame([(1,), (0,), (7,), (None,)], "code int")
    assert [r[0] for r in flags.select(decode_flag("code", 1, 0, "yes", "no")).collect()] == ["yes", "no", None, None]


def test_groups_with_equal_sequence_numbers_stay_apart(spark):
    labels = [("6.4 red", p, c, f"{p}{c}{k}", None, k) for p, c in (("p", "x"), ("q", "y")) for k in (1, 2)]
    cells = label_layout(spark.createDataFrame(labels, "spec string, project string, creator string, upper string, lower string, seq long"))
    column = cells.where("spec = '6.4 red' and col = 'upper'").orderBy("row_no")
    assert [r["value"] for r in column.collect()] == ["6.4 red", "p", "px1", "px2", "q", "qy1", "qy2"]
    positions = [(c, k, f"{c}{k}", "n") for c in "xy" for k in (1, 2)]
    rows = position_layout(spark.createDataFrame(positions, "creator string, seq long, position string, connector string"))
    assert [tuple(r) for r in rows.select("creator_rank", "row_no", "left").orderBy("creator_rank", F.col("row_no")).collect()] == [
        (1, 1, "x"), (1, 2, "x1"), (1, 3, "x2"), (2, 1, "y"), (2, 2, "y1"), (2, 3, "y2"),
    ]
