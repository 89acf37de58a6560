WITH days AS (SELECT (DATE '2015-01-01' + i::INT) AS day FROM range(7670) t(i)),
flags AS (
  SELECT day, bool_or(is_rest) AS any_rest, bool_or(NOT is_rest) AS any_work FROM holiday_overrides
  WHERE is_rest IS NOT NULL GROUP BY day
),
cal AS (
  SELECT d.day, CASE WHEN f.any_rest THEN false WHEN f.any_work THEN true ELSE isodow(d.day) <= 5 END AS is_workday
  FROM days d LEFT JOIN flags f ON f.day = d.day
),
r AS (SELECT day, is_workday, CASE WHEN is_workday THEN 450 ELSE 0 END::BIGINT AS work_minutes FROM cal
      WHERE day BETWEEN DATE '2023-01-01' AND DATE '2025-03-31')
SELECT day, is_workday, work_minutes,
       coalesce(sum(work_minutes) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cum_minutes
FROM r
