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
)
SELECT process, instance_id, ticket_no FROM instances
