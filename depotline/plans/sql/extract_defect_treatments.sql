SELECT id, ticket_no,
       CASE bill_status WHEN 'A' THEN 'processing' WHEN 'B' THEN 'diagnosing' WHEN 'C' THEN 'accepted'
            WHEN 'D' THEN 'rectifying' WHEN 'F' THEN 'in acceptance' WHEN 'G' THEN 'incomplete'
            WHEN 'H' THEN 'finished' ELSE bill_status END AS status,
       created_at, rework_executor, diagnostician, component, inherited_component, cause, responsible_unit,
       audited_at, modified_at
FROM defect_treatments
