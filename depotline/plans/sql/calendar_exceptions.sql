WITH days AS (
  SELECT worked_at::DATE AS day, hours + coalesce(extra_hours, 0) AS hours,
         CASE WHEN length(rtrim(worker, ' ')) = 5 THEN 'E0' || worker ELSE worker END AS worker
  FROM work_report_snaps
  WHERE snap_no = (SELECT max(snap_no) FROM work_report_snaps) AND worked_at >= TIMESTAMP '2022-12-20 12:00:00'
)
SELECT o.id, o.day, CASE WHEN o.is_rest THEN 'day off' WHEN NOT o.is_rest THEN 'working day' END AS kind,
       CASE WHEN o.swapped_with <> DATE '9999-12-31' THEN o.swapped_with END AS swapped_with,
       (SELECT count(DISTINCT d.worker) FROM days d WHERE d.day = o.day) AS n_workers,
       coalesce((SELECT sum(d.hours) FROM days d WHERE d.day = o.day), 0)::DECIMAL(20, 2) AS hours
FROM holiday_overrides o WHERE o.day > DATE '2022-12-20'
