WITH snaps AS (SELECT DISTINCT snap_no FROM work_report_snaps),
pairs AS (
  SELECT * FROM (SELECT snap_no AS from_snap, lead(snap_no) OVER (ORDER BY snap_no) AS to_snap FROM snaps)
  WHERE to_snap IS NOT NULL
),
per AS (
  SELECT snap_no,
         CASE WHEN length(rtrim(worker, ' ')) = 5 THEN 'E0' || worker ELSE worker END AS worker,
         date_trunc('month', worked_at)::DATE AS month, sum(hours) AS h, count(*) AS n
  FROM work_report_snaps GROUP BY ALL
),
sides AS (
  SELECT p.from_snap, p.to_snap, worker, month, h AS hb, 0 AS ha, n AS nb, 0 AS na
  FROM per JOIN pairs p ON per.snap_no = p.from_snap
  UNION ALL
  SELECT p.from_snap, p.to_snap, worker, month, 0, h, 0, n
  FROM per JOIN pairs p ON per.snap_no = p.to_snap
)
SELECT from_snap::INT AS from_snap, to_snap::INT AS to_snap, worker, month,
       sum(hb)::DECIMAL(20, 2) AS hours_before, sum(ha)::DECIMAL(20, 2) AS hours_after,
       (sum(ha) - sum(hb))::DECIMAL(20, 2) AS hours_change,
       sum(nb)::BIGINT AS lines_before, sum(na)::BIGINT AS lines_after
FROM sides
GROUP BY from_snap, to_snap, worker, month
HAVING sum(hb) <> sum(ha) OR sum(nb) <> sum(na)
