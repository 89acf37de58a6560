SELECT id, ticket_no,
       CASE bill_status WHEN 'A' THEN 'draft' WHEN 'B' THEN 'awaiting response' WHEN 'C' THEN 'responded'
            WHEN 'D' THEN 'transferring' WHEN 'E' THEN 'handled' WHEN 'F' THEN 'closed' ELSE bill_status END AS status,
       created_at, responded_at, project_short, project, reporter, rectifier, transferee, responder, modified_at
FROM defect_reports
