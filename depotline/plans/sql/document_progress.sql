WITH person AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_no
      ORDER BY CASE WHEN is_primary THEN 1 ELSE 0 END DESC, modified_at DESC, id DESC) AS rn
    FROM staff WHERE employee_no IS NOT NULL) WHERE rn = 1
),
rep AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_no ORDER BY id DESC) AS rn FROM defect_reports) WHERE rn = 1),
docs AS (SELECT entity, ticket_no, count(DISTINCT instance_id)::BIGINT AS n_instances FROM flow_instances GROUP BY ALL),
running AS (
  SELECT DISTINCT entity, ticket_no FROM (
    SELECT entity, ticket_no, instance_id FROM flow_instances WHERE state = 'running'
    EXCEPT SELECT entity, ticket_no, instance_id FROM flow_instances WHERE state = 'finished')
),
operations AS (
  SELECT * FROM (
    SELECT i.entity, i.ticket_no, l.*, row_number() OVER (PARTITION BY i.entity, i.ticket_no ORDER BY l.ts DESC, l.id DESC) AS rn
    FROM (SELECT DISTINCT entity, ticket_no, instance_id FROM flow_instances) i JOIN flow_log l ON l.instance_id = i.instance_id)
  WHERE rn = 1
)
SELECT d.entity, d.ticket_no, d.n_instances, r.entity IS NOT NULL AS is_running, o.ts AS last_at, o.activity AS last_activity,
       o.result AS last_result, o.operator_no AS last_operator, p.name AS operator_name, p.org_l2 AS operator_unit, rep.project
FROM docs d LEFT JOIN running r ON r.entity = d.entity AND r.ticket_no = d.ticket_no
LEFT JOIN operations o ON o.entity = d.entity AND o.ticket_no = d.ticket_no
LEFT JOIN person p ON p.employee_no = o.operator_no LEFT JOIN rep ON rep.ticket_no = d.ticket_no
