WITH person AS (
  SELECT employee_no, org_l2, team FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_no
      ORDER BY CASE WHEN is_primary THEN 1 ELSE 0 END DESC, modified_at DESC, id DESC) AS rn
    FROM staff WHERE employee_no IS NOT NULL) WHERE rn = 1
),
wr AS (
  SELECT id, worked_at,
         CASE WHEN length(rtrim(worker, ' ')) = 5 THEN 'E0' || worker ELSE worker END AS worker, hours, extra_hours
  FROM work_report_snaps
  WHERE snap_no = (SELECT max(snap_no) FROM work_report_snaps) AND worked_at >= TIMESTAMP '2022-12-20 12:00:00'
)
SELECT p.org_l2 AS unit, p.team, date_trunc('month', wr.worked_at)::DATE AS month,
       count(DISTINCT wr.worker)::BIGINT AS workers, sum(wr.hours)::DECIMAL(20, 2) AS hours,
       coalesce(sum(wr.extra_hours), 0)::DECIMAL(20, 2) AS extra_hours, count(*)::BIGINT AS n_lines
FROM wr LEFT JOIN person p ON wr.worker = p.employee_no
GROUP BY 1, 2, 3
