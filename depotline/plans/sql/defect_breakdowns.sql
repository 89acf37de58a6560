WITH running AS (
  SELECT f.id, f.instance_id, f.ticket_no, f.root_id,
         CASE WHEN NOT (f.process IS NULL OR regexp_replace(f.process, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '') THEN f.process ELSE r.root_process END AS process_key
  FROM flow_instances f
  LEFT JOIN (SELECT instance_id, min(process) AS root_process FROM flow_instances
             WHERE NOT (process IS NULL OR regexp_replace(process, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '') GROUP BY instance_id) r ON f.root_id = r.instance_id
  WHERE f.state = 'running'
),
inst_all AS (
  SELECT process, instance_id, ticket_no FROM flow_instances
  WHERE state = 'finished' AND process IN ('defect_report_flow', 'defect_treatment_flow')
  UNION ALL
  SELECT process_key, instance_id, ticket_no FROM running WHERE process_key IN ('defect_report_flow', 'defect_treatment_flow')
),
instances AS (
  SELECT DISTINCT process, instance_id, ticket_no FROM inst_all i
  WHERE process <> 'defect_report_flow'
     OR EXISTS (SELECT 1 FROM defect_reports d WHERE d.ticket_no = i.ticket_no AND d.bill_status IS NOT NULL AND d.bill_status <> 'A')
),
milestones AS (
  SELECT i.ticket_no,
    max(l.ts) FILTER (WHERE i.process = 'defect_report_flow' AND l.activity = 'report submitted' AND l.result = 'submit') AS report_submitted_at,
    max(l.ts) FILTER (WHERE i.process = 'defect_treatment_flow' AND l.activity = 'treatment submitted' AND l.result = 'submit') AS treatment_submitted_at,
    max(l.ts) FILTER (WHERE i.process = 'defect_treatment_flow' AND l.activity = 'diagnostician' AND l.result = 'Consent') AS diagnosed_at,
    max(l.ts) FILTER (WHERE i.process = 'defect_treatment_flow' AND l.activity = 'rework executor' AND l.result = 'Consent') AS reworked_at,
    max(l.ts) FILTER (WHERE i.process = 'defect_treatment_flow' AND l.activity = 'reporter' AND l.result = 'Consent') AS accepted_at
  FROM instances i LEFT JOIN flow_log l ON l.instance_id = i.instance_id
  GROUP BY i.ticket_no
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
month AS (
  SELECT k.* FROM tickets k JOIN milestones m ON m.ticket_no = k.ticket_no
  WHERE m.report_submitted_at >= TIMESTAMP '2024-12-01 00:00:00'
)
SELECT 'component' AS dimension, t_component AS label, count(*)::BIGINT AS value FROM month WHERE NOT (t_component IS NULL OR regexp_replace(t_component, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '') GROUP BY 2
UNION ALL SELECT 'project', project, count(*)::BIGINT FROM month WHERE NOT (project IS NULL OR regexp_replace(project, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '') GROUP BY 2
UNION ALL SELECT 'responsible_unit', t_unit, count(*)::BIGINT FROM month WHERE NOT (t_unit IS NULL OR regexp_replace(t_unit, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '') GROUP BY 2
