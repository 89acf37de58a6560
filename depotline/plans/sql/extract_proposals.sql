WITH person AS (
  SELECT employee_no, name, org_l1, org_l2, team FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_no
      ORDER BY CASE WHEN is_primary THEN 1 ELSE 0 END DESC, modified_at DESC, id DESC) AS rn
    FROM staff WHERE employee_no IS NOT NULL) WHERE rn = 1
)
SELECT p.id, p.proposer_no, s.name AS proposer_name, s.team, s.org_l2, p.division, p.status, p.submitted_at
FROM proposals p LEFT JOIN person s ON s.employee_no = p.proposer_no
