SELECT id, bill_no,
       CASE bill_status WHEN 'A' THEN 'draft' WHEN 'B' THEN 'submitted' WHEN 'C' THEN 'approved' ELSE 'unknown' END AS status,
       work_status, planned_start, company, location, work_type, content, project, vehicle, bay, basis, hazards,
       contact_no, applicant, phone, headcount, submitted_at, modified_at
FROM permits
