"""The overdue-stage worklist against the stage rows it is drawn from."""

from datetime import datetime

from pyspark.sql import functions as F

from depotline.plans import defects

from .conftest import data_dir

AS_OF = datetime(2024, 12, 20, 12, 0, 0)


def test_worklist_is_the_late_unfinished_stages(spark):
    base = data_dir("sf0.01")
    stages = defects.stage_sla(spark, base, AS_OF)
    owners = defects.stage_owners(spark, base)
    expected = {
        (r["ticket_no"], r["stage"], r["team"], r["due_at"])
        for r in stages.join(owners, ["ticket_no", "stage"], "left").collect()
        if r["start_at"] is not None and r["end_at"] is None and r["due_at"] < AS_OF
    }
    worklist = defects.stage_overdue_worklist(spark, base, AS_OF)
    rows = worklist.collect()
    got = {(r["ticket_no"], r["stage"], r["team"], r["due_at"]) for r in rows}
    assert len(rows) == len(got)
    assert got == expected
    assert expected, "the tables hold overdue stages"
    # every late, unfinished stage is 'late' in the stage rows, and overdue time is never negative
    assert all(r["overdue_minutes"] is not None and r["overdue_minutes"] >= 0 for r in rows)
    statuses = stages.join(worklist.select("ticket_no", "stage"), ["ticket_no", "stage"], "left_semi")
    assert statuses.where(F.col("status") != "late").count() == 0


def test_worklist_on_odd_rows(spark):
    rows = defects.stage_overdue_worklist(spark, data_dir("odd"), AS_OF).collect()
    assert all(r["due_at"] < AS_OF for r in rows)
