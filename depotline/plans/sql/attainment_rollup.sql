WITH person AS (
  SELECT employee_no, name, org_l1, org_l2, team FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_no
      ORDER BY CASE WHEN is_primary THEN 1 ELSE 0 END DESC, modified_at DESC, id DESC) AS rn
    FROM staff WHERE employee_no IS NOT NULL) WHERE rn = 1
),
done AS (
  SELECT s.team, count(*) AS n FROM proposals p JOIN person s ON s.employee_no = p.proposer_no
  WHERE p.division = 'Assembly Division' AND p.submitted_at >= TIMESTAMP '2024-12-01 00:00:00' AND s.team IS NOT NULL
  GROUP BY s.team
),
teams AS (
  SELECT t.department, t.team, t.target::BIGINT AS target, coalesce(d.n, 0)::BIGINT AS done
  FROM team_targets t LEFT JOIN done d ON d.team = t.team
),
d AS (SELECT department, sum(target)::BIGINT AS target, sum(done)::BIGINT AS done FROM teams GROUP BY department)
SELECT department, target, done, target - done AS gap,
       CASE WHEN target = 0 THEN 100.0 ELSE 100.0 * done / target END AS rate
FROM d
