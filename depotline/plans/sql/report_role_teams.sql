WITH person AS (
  SELECT employee_no, name, org_l1, org_l2, team FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_no
      ORDER BY CASE WHEN is_primary THEN 1 ELSE 0 END DESC, modified_at DESC, id DESC) AS rn
    FROM staff WHERE employee_no IS NOT NULL) WHERE rn = 1
)
SELECT r.id, a.team AS reporter_team, a.org_l2 AS reporter_unit, b.team AS rectifier_team, b.org_l2 AS rectifier_unit,
       c.team AS responder_team, c.org_l2 AS responder_unit
FROM defect_reports r
LEFT JOIN person a ON a.employee_no = r.reporter
LEFT JOIN person b ON b.employee_no = r.rectifier
LEFT JOIN person c ON c.employee_no = r.responder
