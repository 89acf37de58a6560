WITH days AS (SELECT (DATE '2015-01-01' + i::INT) AS day FROM range(7670) t(i)),
flags AS (
  SELECT day, bool_or(is_rest) AS any_rest, bool_or(NOT is_rest) AS any_work FROM holiday_overrides
  WHERE is_rest IS NOT NULL GROUP BY day
),
cal AS (
  SELECT d.day, CASE WHEN f.any_rest THEN false WHEN f.any_work THEN true ELSE isodow(d.day) <= 5 END AS is_workday
  FROM days d LEFT JOIN flags f ON f.day = d.day
),
shifts(s, e) AS (VALUES (INTERVAL '8 hours 30 minutes', INTERVAL '12 hours'),
                        (INTERVAL '13 hours 30 minutes', INTERVAL '17 hours 30 minutes')),
t AS (SELECT id, created_at AS a, audited_at AS b FROM defect_treatments),
shift_overlap AS (
  SELECT t.id,
         sum(greatest(0, epoch(least(t.b, c.day + sh.e)) - epoch(greatest(t.a, c.day + sh.s)))) / 60.0 AS minutes
  FROM t JOIN cal c ON c.is_workday AND c.day BETWEEN t.a::DATE AND t.b::DATE
  CROSS JOIN shifts sh
  WHERE t.a IS NOT NULL AND t.b IS NOT NULL AND t.b >= t.a
  GROUP BY t.id
)
SELECT t.id, CASE WHEN t.a IS NULL OR t.b IS NULL OR t.b < t.a THEN NULL ELSE coalesce(o.minutes, 0.0) END AS work_minutes
FROM t LEFT JOIN shift_overlap o ON o.id = t.id
