WITH person AS (
  SELECT employee_no, name, org_l1, org_l2, team FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_no
      ORDER BY CASE WHEN is_primary THEN 1 ELSE 0 END DESC, modified_at DESC, id DESC) AS rn
    FROM staff WHERE employee_no IS NOT NULL) WHERE rn = 1
),
rep AS (
  SELECT ticket_no, arg_max(id, id) AS r_id, max(responded_at) AS responded_at FROM defect_reports
  WHERE ticket_no IS NOT NULL GROUP BY ticket_no
),
trt AS (SELECT ticket_no, max(id) AS t_id FROM defect_treatments WHERE ticket_no IS NOT NULL GROUP BY ticket_no),
tickets AS (
  SELECT coalesce(rep.ticket_no, trt.ticket_no) AS ticket_no, r.*, t.id AS t_id, t.component AS t_component,
         t.responsible_unit AS t_unit, t.rework_executor AS t_rework, t.diagnostician AS t_diag, t.cause AS t_cause
  FROM rep FULL OUTER JOIN trt ON rep.ticket_no = trt.ticket_no
  LEFT JOIN defect_reports r ON r.id = rep.r_id
  LEFT JOIN defect_treatments t ON t.id = trt.t_id
),
owners AS (
  SELECT ticket_no, 'response' AS stage, coalesce(responder, transferee, rectifier) AS owner_no FROM tickets
  UNION ALL SELECT ticket_no, 'first_diagnosis', t_rework FROM tickets
  UNION ALL SELECT ticket_no, 'second_diagnosis', t_diag FROM tickets
  UNION ALL SELECT ticket_no, 'rework', t_rework FROM tickets
  UNION ALL SELECT ticket_no, 'acceptance', reporter FROM tickets
)
SELECT o.ticket_no, o.stage, o.owner_no, p.team FROM owners o LEFT JOIN person p ON p.employee_no = o.owner_no
