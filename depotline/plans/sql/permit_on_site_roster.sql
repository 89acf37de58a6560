SELECT DISTINCT company, applicant, phone, location, bay, work_type, content, vehicle
FROM permits
WHERE work_status IN ('entered', 'working', 'temporarily out', 'work finished')
