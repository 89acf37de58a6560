WITH roots AS (
  SELECT instance_id, min(process) AS root_process FROM flow_instances
  WHERE NOT (process IS NULL OR regexp_replace(process, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '')
  GROUP BY instance_id
)
SELECT f.id, f.instance_id, f.ticket_no, f.entity, f.process,
       CASE WHEN NOT (f.process IS NULL OR regexp_replace(f.process, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '')
            THEN f.process ELSE r.root_process END AS process_key,
       f.state, f.root_id, f.started_at
FROM flow_instances f LEFT JOIN roots r ON f.root_id = r.instance_id
