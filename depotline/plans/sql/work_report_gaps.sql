WITH flags AS (
  SELECT day, bool_or(is_rest) AS any_rest FROM holiday_overrides WHERE is_rest IS NOT NULL GROUP BY day
),
worked AS (
  SELECT c.day::DATE AS day FROM range(DATE '2022-12-01', DATE '2024-12-20', INTERVAL 1 DAY) c(day)
  LEFT JOIN flags f ON f.day = c.day WHERE CASE WHEN f.any_rest IS NULL THEN isodow(c.day) <= 5 ELSE NOT f.any_rest END
),
reports AS (
  SELECT DISTINCT CASE WHEN length(rtrim(worker, ' ')) = 5 THEN 'E0' || worker ELSE worker END AS worker, worked_at::DATE AS day
  FROM work_report_snaps
  WHERE snap_no = (SELECT max(snap_no) FROM work_report_snaps) AND worked_at >= TIMESTAMP '2022-12-20 12:00:00'
),
people AS (
  SELECT CASE WHEN length(rtrim(employee_no, ' ')) = 5 THEN 'E0' || employee_no ELSE employee_no END AS worker, left_on
  FROM staff WHERE employee_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN length(rtrim(employee_no, ' ')) = 5 THEN 'E0' || employee_no ELSE employee_no END ORDER BY coalesce(is_primary, false) DESC, modified_at DESC NULLS LAST, id DESC) = 1
),
expected AS (
  SELECT r.worker, w.day, row_number() OVER (PARTITION BY r.worker ORDER BY w.day) AS place, max(w.day) OVER (PARTITION BY r.worker) AS last_day
  FROM (SELECT worker, min(day) AS since FROM reports GROUP BY worker) r
  LEFT JOIN people p ON p.worker = r.worker
  JOIN worked w ON w.day > r.since AND (p.left_on IS NULL OR w.day <= p.left_on)
),
missing AS (
  SELECT *, place - row_number() OVER (PARTITION BY worker ORDER BY day) AS run FROM expected e ANTI JOIN reports r ON r.worker = e.worker AND r.day = e.day
)
SELECT worker, min(day) AS from_day, max(day) AS to_day, count(*) AS n_days, max(day) = any_value(last_day) AS is_open
FROM missing GROUP BY worker, run HAVING count(*) >= 5
