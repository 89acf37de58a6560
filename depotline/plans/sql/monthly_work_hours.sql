WITH wr AS (
  SELECT id, worked_at,
         CASE WHEN length(rtrim(worker, ' ')) = 5 THEN 'E0' || worker ELSE worker END AS worker, hours, extra_hours
  FROM work_report_snaps
  WHERE snap_no = (SELECT max(snap_no) FROM work_report_snaps) AND worked_at >= TIMESTAMP '2022-12-20 12:00:00'
)
SELECT worker, date_trunc('month', worked_at)::DATE AS month, sum(hours)::DECIMAL(20, 2) AS hours,
       coalesce(sum(extra_hours), 0)::DECIMAL(20, 2) AS extra_hours, count(*)::BIGINT AS n_lines,
       count(DISTINCT id)::BIGINT AS n_reports
FROM wr GROUP BY 1, 2
