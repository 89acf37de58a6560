"""Each dataset with reference SQL must equal that SQL run in DuckDB over the same tables.

Runs on a regular dataset and on the small dataset with NULLs, repeated rows and repeated keys.
"""

import glob
import os

import duckdb
import pytest

from depotline.plans import (
    audits,
    defect_history,
    defects,
    extracts,
    permits,
    proposals,
    replication,
    staff_reports,
    treatment_sync,
    wire,
    work_hours,
    work_report_history,
    workflow_reports,
)
from depotline.plans.reference_sql import reference_queries

from .conftest import data_dir

JOBS = {
    "attainment_rollup": proposals.attainment_rollup,
    "calendar_exceptions": staff_reports.calendar_exceptions,
    "defect_breakdowns": defects.defect_breakdowns,
    "defect_cause_tree": defects.defect_cause_tree,
    "extract_defect_reports": extracts.extract_defect_reports,
    "extract_defect_treatments": extracts.extract_defect_treatments,
    "extract_holiday_overrides": extracts.extract_holiday_overrides,
    "extract_permits": extracts.extract_permits,
    "extract_proposals": extracts.extract_proposals,
    "extract_staff": extracts.extract_staff,
    "extract_work_reports": replication.extract_work_reports,
    "extract_workflow_instances": extracts.extract_workflow_instances,
    "extract_workflow_log": extracts.extract_workflow_log,
    "inherit_root_process": defects.inherit_root_process,
    "monthly_work_hours": replication.monthly_work_hours,
    "permit_breakdowns": permits.permit_breakdowns,
    "permit_cards": permits.permit_cards,
    "permit_daily_trend": permits.permit_daily_trend,
    "permit_flow_links": permits.permit_flow_links,
    "permit_headcount_on_site": permits.permit_headcount_on_site,
    "permit_flow_nodes": permits.permit_flow_nodes,
    "permit_hazard_counts": permits.permit_hazard_counts,
    "permit_monthly_trend": permits.permit_monthly_trend,
    "permit_on_site_roster": permits.permit_on_site_roster,
    "permit_project_tree": permits.permit_project_tree,
    "permit_trend_labels": permits.permit_trend_labels,
    "permit_type_tree": permits.permit_type_tree,
    "refresh_decision": replication.refresh_decision_job,
    "report_role_teams": defects.report_role_teams,
    "snapshot_diff": replication.snapshot_diff,
    "split_cause_levels": defects.split_cause_levels,
    "stage_owners": defects.stage_owners,
    "target_attainment": proposals.target_attainment,
    "team_monthly_work_hours": work_hours.team_monthly_work_hours,
    "ticket_milestones": defects.ticket_milestones,
    "ticket_pairs": defects.ticket_pairs,
    "wire_label_layout": wire.wire_label_layout,
    "wire_position_layout": wire.wire_position_layout,
    "work_calendar": defects.work_calendar_days,
    "workflow_instances": defects.defect_workflow_instances,
    "working_minutes_between": defects.treatment_working_minutes,
    "defect_recurrence": defect_history.defect_recurrence,
    "document_progress": workflow_reports.document_progress,
    "proposal_participation": staff_reports.proposal_participation,
    "prune_replica_versions": work_report_history.prune_replica_versions,
    "reference_integrity_audit": audits.reference_integrity_audit,
    "replica_reconciliation": audits.replica_reconciliation,
    "sync_treatments_with_reports": treatment_sync.sync_treatments_with_reports,
    "work_report_versions": work_report_history.work_report_versions,
    "work_report_gaps": staff_reports.work_report_gaps,
    "worker_day_overtime": staff_reports.worker_day_overtime,
    "workflow_step_times": workflow_reports.workflow_step_times,
    "work_report_history_changes": work_hours.work_report_history_changes,
}

DATASETS = ["sf0.01", "odd"]


def duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir("sf0.01")), request.param)
    return folder, duck(folder)


def test_every_reference_has_a_job():
    assert set(reference_queries()) <= set(JOBS)
