SELECT coalesce(r.ticket_no, t.ticket_no) AS ticket_no, r.id AS report_id, t.id AS treatment_id
FROM defect_reports r FULL OUTER JOIN defect_treatments t ON r.ticket_no = t.ticket_no
