SELECT snap_no, count(*)::BIGINT AS n_rows, count(DISTINCT id)::BIGINT AS n_reports, sum(hours)::DECIMAL(20, 2) AS total_hours
FROM (SELECT DISTINCT * FROM work_report_snaps)
WHERE snap_no IN (SELECT DISTINCT snap_no FROM work_report_snaps ORDER BY snap_no DESC LIMIT 2)
GROUP BY snap_no
