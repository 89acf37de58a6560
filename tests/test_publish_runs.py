"""Whole publish runs: what they store and publish equals the single datasets computed alone."""

from collections import Counter

import pytest

from depotline.plans import defects, permits
from depotline.sources.store import Warehouse

from .conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def _multiset(df, cols=None):
    return Counter(rows_of((df.select(*cols) if cols else df).collect()))


def test_defect_fact_carries_every_stage(spark, base):
    fact = {r["ticket_no"]: r for r in defects.defect_sla_fact(spark, base).collect()}
    stages = defects.stage_sla(spark, base).collect()
    teams = {(r["ticket_no"], r["stage"]): r["team"] for r in defects.stage_owners(spark, base).collect()}
    assert set(fact) == {r["ticket_no"] for r in stages}
    for r in stages:
        row = fact[r["ticket_no"]]
        s = r["stage"]
        assert row[f"{s}_start"] == r["start_at"]
        assert row[f"{s}_due"] == r["due_at"]
        assert row[f"{s}_actual"] == r["end_at"]
        assert row[f"{s}_minutes"] == r["work_minutes"]
        assert row[f"{s}_status"] == r["status"]
        assert row[f"{s}_team"] == teams[(r["ticket_no"], s)]


def test_defect_publish_run_matches_single_datasets(spark, base):
    written = {r["dataset"]: r["rows"] for r in defects.defect_sla_publish(spark, base).collect()}
    wh = Warehouse(spark)
    assert written["dwd.defect_sla_fact"] == wh.read("dwd", "defect_sla_fact").count()
    cards = wh.read("pub", "defect_stage_cards")
    summary = defects.stage_summary(spark, base)
    assert _multiset(cards) == _multiset(summary)
    assert _multiset(wh.read("pub", "defect_cause_tree")) == _multiset(defects.defect_cause_tree(spark, base))
    assert _multiset(wh.read("pub", "defect_breakdowns")) == _multiset(defects.defect_breakdowns(spark, base))
    rates = wh.read("pub", "defect_team_rates").collect()
    flat_rates = Counter((r["title"], g["name"], g["ontime"], g["total"]) for r in rates for g in r["group"])
    single = defects.on_time_by_team(spark, base).collect()
    assert flat_rates == Counter((r["stage"], r["team"], r["ontime"], r["total"]) for r in single)
    assert wh.read("pub", "defect_detail").count() == written["dwd.defect_sla_fact"]
    for name in ("defect_stage_cards", "defect_team_rates", "defect_breakdowns", "defect_cause_tree", "defect_detail"):
        assert written[f"pub.{name}"] == wh.read("pub", name).count()


def test_contractor_publish_run_matches_single_datasets(spark, base):
    written = {r["dataset"]: r["rows"] for r in permits.contractor_dashboard_publish(spark, base).collect()}
    wh = Warehouse(spark)
    singles = {
        "permit_flow_nodes": permits.permit_flow_nodes,
        "permit_flow_links": permits.permit_flow_links,
        "permit_cards": permits.permit_cards,
        "permit_monthly_trend": permits.permit_monthly_trend,
        "permit_daily_trend": permits.permit_daily_trend,
        "permit_trend_labels": permits.permit_trend_labels,
        "permit_hazard_counts": permits.permit_hazard_counts,
        "permit_breakdowns": permits.permit_breakdowns,
        "permit_type_tree": permits.permit_type_tree,
        "permit_project_tree": permits.permit_project_tree,
        "permit_detail": permits.permit_detail,
        "permit_on_site_roster": permits.permit_on_site_roster,
    }
    for name, fn in singles.items():
        published = wh.read("pub", name)
        assert written[f"pub.{name}"] == published.count()
        assert _multiset(published) == _multiset(fn(spark, base)), name
