WITH wr AS (
  SELECT id, worked_at,
         CASE WHEN length(rtrim(worker, ' ')) = 5 THEN 'E0' || worker ELSE worker END AS worker, hours, extra_hours
  FROM work_report_snaps
  WHERE snap_no = (SELECT max(snap_no) FROM work_report_snaps) AND worked_at >= TIMESTAMP '2022-12-20 12:00:00'
)
SELECT id, worked_at, worker, hours, extra_hours FROM wr
