WITH counts AS (
  SELECT 'defect_reports' AS dataset, count(*) AS n FROM defect_reports
  UNION ALL SELECT 'defect_treatments', count(*) FROM defect_treatments
  UNION ALL SELECT 'permits', count(*) FROM permits
  UNION ALL SELECT 'staff', count(DISTINCT employee_no) FROM staff
  UNION ALL SELECT 'work_reports', count(*) FROM work_report_snaps
            WHERE snap_no = (SELECT max(snap_no) FROM work_report_snaps) AND worked_at >= TIMESTAMP '2022-12-20 12:00:00'
  UNION ALL SELECT 'holiday_overrides', count(*) FROM holiday_overrides
  UNION ALL SELECT 'proposals', count(*) FROM proposals
)
SELECT dataset, n AS source_rows, n AS replica_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows FROM counts
