WITH days AS (SELECT (DATE '2022-01-01' + i::INT) AS day FROM range(1500) t(i)),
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
log AS (SELECT DISTINCT ON (id) * FROM flow_log),
moments AS (SELECT instance_id, ts, lag(ts) OVER (PARTITION BY instance_id ORDER BY ts) AS before FROM (SELECT DISTINCT instance_id, ts FROM log)),
waits AS (
  SELECT m.instance_id, m.ts, sum(greatest(0, epoch(least(m.ts, c.day + sh.e)) - epoch(greatest(m.before, c.day + sh.s)))) / 60.0 AS minutes
  FROM moments m JOIN cal c ON c.is_workday AND c.day BETWEEN m.before::DATE AND m.ts::DATE CROSS JOIN shifts sh
  GROUP BY ALL
),
entities AS (SELECT instance_id, min(entity) AS entity FROM flow_instances GROUP BY instance_id)
SELECT e.entity, l.activity, count(*)::BIGINT AS n_operations, count(*) FILTER (l.result = 'Reject')::BIGINT AS n_rejected,
       avg(CASE WHEN m.before IS NOT NULL THEN coalesce(w.minutes, 0) END) AS avg_wait_minutes,
       max(CASE WHEN m.before IS NOT NULL THEN coalesce(w.minutes, 0) END) AS max_wait_minutes
FROM log l JOIN moments m ON m.instance_id = l.instance_id AND m.ts = l.ts
LEFT JOIN waits w ON w.instance_id = l.instance_id AND w.ts = l.ts
LEFT JOIN entities e ON e.instance_id = l.instance_id
GROUP BY e.entity, l.activity
