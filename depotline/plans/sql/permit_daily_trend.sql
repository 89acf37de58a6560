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
SELECT series, period, n FROM filled
