SELECT 'defect_reports.reporter' AS reference, count(reporter) AS n_rows, count(*) - count(reporter) AS n_null,
       count(reporter) FILTER (reporter NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT reporter) FILTER (reporter NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM defect_reports
UNION ALL
SELECT 'defect_reports.rectifier' AS reference, count(rectifier) AS n_rows, count(*) - count(rectifier) AS n_null,
       count(rectifier) FILTER (rectifier NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT rectifier) FILTER (rectifier NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM defect_reports
UNION ALL
SELECT 'defect_reports.transferee' AS reference, count(transferee) AS n_rows, count(*) - count(transferee) AS n_null,
       count(transferee) FILTER (transferee NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT transferee) FILTER (transferee NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM defect_reports
UNION ALL
SELECT 'defect_reports.responder' AS reference, count(responder) AS n_rows, count(*) - count(responder) AS n_null,
       count(responder) FILTER (responder NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT responder) FILTER (responder NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM defect_reports
UNION ALL
SELECT 'defect_treatments.rework_executor' AS reference, count(rework_executor) AS n_rows, count(*) - count(rework_executor) AS n_null,
       count(rework_executor) FILTER (rework_executor NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT rework_executor) FILTER (rework_executor NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM defect_treatments
UNION ALL
SELECT 'defect_treatments.diagnostician' AS reference, count(diagnostician) AS n_rows, count(*) - count(diagnostician) AS n_null,
       count(diagnostician) FILTER (diagnostician NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT diagnostician) FILTER (diagnostician NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM defect_treatments
UNION ALL
SELECT 'flow_log.operator_no' AS reference, count(operator_no) AS n_rows, count(*) - count(operator_no) AS n_null,
       count(operator_no) FILTER (operator_no NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT operator_no) FILTER (operator_no NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM flow_log
UNION ALL
SELECT 'permits.contact_no' AS reference, count(contact_no) AS n_rows, count(*) - count(contact_no) AS n_null,
       count(contact_no) FILTER (contact_no NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT contact_no) FILTER (contact_no NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM permits
UNION ALL
SELECT 'proposals.proposer_no' AS reference, count(proposer_no) AS n_rows, count(*) - count(proposer_no) AS n_null,
       count(proposer_no) FILTER (proposer_no NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT proposer_no) FILTER (proposer_no NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM proposals
UNION ALL
SELECT 'work_report_snaps.worker' AS reference, count(worker) AS n_rows, count(*) - count(worker) AS n_null,
       count(worker) FILTER (worker NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken,
       count(DISTINCT worker) FILTER (worker NOT IN (SELECT employee_no FROM staff WHERE employee_no IS NOT NULL)) AS n_broken_values
FROM work_report_snaps
UNION ALL
SELECT 'team_targets.team' AS reference, count(team) AS n_rows, count(*) - count(team) AS n_null,
       count(team) FILTER (team NOT IN (SELECT team FROM staff WHERE team IS NOT NULL)) AS n_broken,
       count(DISTINCT team) FILTER (team NOT IN (SELECT team FROM staff WHERE team IS NOT NULL)) AS n_broken_values
FROM team_targets
UNION ALL
SELECT 'defect_treatments.ticket_no' AS reference, count(ticket_no) AS n_rows, count(*) - count(ticket_no) AS n_null,
       count(ticket_no) FILTER (ticket_no NOT IN (SELECT ticket_no FROM defect_reports WHERE ticket_no IS NOT NULL)) AS n_broken,
       count(DISTINCT ticket_no) FILTER (ticket_no NOT IN (SELECT ticket_no FROM defect_reports WHERE ticket_no IS NOT NULL)) AS n_broken_values
FROM defect_treatments
UNION ALL
SELECT 'flow_log.instance_id' AS reference, count(instance_id) AS n_rows, count(*) - count(instance_id) AS n_null,
       count(instance_id) FILTER (instance_id NOT IN (SELECT instance_id FROM flow_instances WHERE instance_id IS NOT NULL)) AS n_broken,
       count(DISTINCT instance_id) FILTER (instance_id NOT IN (SELECT instance_id FROM flow_instances WHERE instance_id IS NOT NULL)) AS n_broken_values
FROM flow_log
UNION ALL
SELECT 'flow_instances.root_id' AS reference, count(root_id) AS n_rows, count(*) - count(root_id) AS n_null,
       count(root_id) FILTER (root_id NOT IN (SELECT instance_id FROM flow_instances WHERE instance_id IS NOT NULL)) AS n_broken,
       count(DISTINCT root_id) FILTER (root_id NOT IN (SELECT instance_id FROM flow_instances WHERE instance_id IS NOT NULL)) AS n_broken_values
FROM flow_instances
