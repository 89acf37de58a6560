WITH flags AS (
  SELECT day, bool_or(is_rest) AS any_rest, bool_or(NOT is_rest) AS any_work FROM holiday_overrides
  WHERE is_rest IS NOT NULL GROUP BY day
),
days AS (
  SELECT CASE WHEN length(rtrim(worker, ' ')) = 5 THEN 'E0' || worker ELSE worker END AS worker, worked_at::DATE AS day,
         sum(hours + coalesce(extra_hours, 0)) AS hours
  FROM work_report_snaps
  WHERE snap_no = (SELECT max(snap_no) FROM work_report_snaps) AND worked_at >= TIMESTAMP '2022-12-20 12:00:00'
  GROUP BY ALL
),
judged AS (
  SELECT d.*, CASE WHEN f.any_rest THEN false WHEN f.any_work THEN true ELSE isodow(d.day) <= 5 END AS is_workday
  FROM days d LEFT JOIN flags f ON f.day = d.day
)
SELECT worker || '-' || strftime(day, '%Y%m%d') AS day_key, worker, day, is_workday, hours::DECIMAL(20, 2) AS hours,
       (hours - CASE WHEN is_workday THEN 7.5 ELSE 0 END)::DECIMAL(20, 2) AS overtime_hours
FROM judged WHERE hours > CASE WHEN is_workday THEN 7.5 ELSE 0 END
