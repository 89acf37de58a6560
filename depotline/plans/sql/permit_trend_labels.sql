WITH m AS (
  WITH periods AS (SELECT (DATE '2024-01-01' + to_months(i::INT))::DATE AS period FROM range(12) t(i)),
  series(series) AS (VALUES ('on_site'), ('temporarily_out'), ('left')),
counted AS (
  SELECT date_trunc('month', planned_start)::DATE AS period,
         count(*) FILTER (WHERE work_status IN ('entered', 'working', 'temporarily out', 'work finished')) AS on_site,
         count(*) FILTER (WHERE work_status = 'temporarily out') AS temporarily_out,
         count(*) FILTER (WHERE work_status = 'left') AS "left"
  FROM permits GROUP BY 1
),
filled AS (
  SELECT s.series, p.period,
         coalesce(CASE s.series WHEN 'on_site' THEN c.on_site WHEN 'temporarily_out' THEN c.temporarily_out
                  ELSE c."left" END, 0)::BIGINT AS n
  FROM series s CROSS JOIN periods p LEFT JOIN counted c ON c.period = p.period
)
  SELECT 'month' AS grain, series,
         sum(n) FILTER (WHERE period = DATE '2024-12-01')::BIGINT AS cur,
         sum(n) FILTER (WHERE period = DATE '2024-11-01')::BIGINT AS prev
  FROM filled GROUP BY series
), d AS (
  WITH periods AS (SELECT (DATE '2024-11-21' + i::INT) AS period FROM range(30) t(i)),
  series(series) AS (VALUES ('on_site'), ('temporarily_out'), ('left')),
counted AS (
  SELECT planned_start::DATE AS period,
         count(*) FILTER (WHERE work_status IN ('entered', 'working', 'temporarily out', 'work finished')) AS on_site,
         count(*) FILTER (WHERE work_status = 'temporarily out') AS temporarily_out,
         count(*) FILTER (WHERE work_status = 'left') AS "left"
  FROM permits GROUP BY 1
),
filled AS (
  SELECT s.series, p.period,
         coalesce(CASE s.series WHEN 'on_site' THEN c.on_site WHEN 'temporarily_out' THEN c.temporarily_out
                  ELSE c."left" END, 0)::BIGINT AS n
  FROM series s CROSS JOIN periods p LEFT JOIN counted c ON c.period = p.period
)
  SELECT 'day' AS grain, series,
         sum(n) FILTER (WHERE period = DATE '2024-12-20')::BIGINT AS cur,
         sum(n) FILTER (WHERE period = DATE '2024-12-19')::BIGINT AS prev
  FROM filled GROUP BY series
), both_ AS (SELECT * FROM m UNION ALL SELECT * FROM d)
SELECT grain, series, cur, prev, cur >= prev AS trend,
       CASE WHEN cur >= prev AND prev = 0 AND cur > 0 THEN '+∞%' WHEN cur >= prev AND prev = 0 THEN '+0%'
              WHEN cur >= prev THEN '+' || ((cur - prev) // prev)::VARCHAR || '%'
              WHEN cur = 0 THEN '-∞%' ELSE '-' || ((prev - cur) // cur)::VARCHAR || '%' END AS label,
       CASE WHEN prev = 0 THEN NULL ELSE 100.0 * (cur - prev) / prev END AS pct_change
FROM both_
