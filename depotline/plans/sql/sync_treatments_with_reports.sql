WITH rep AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_no ORDER BY id DESC) AS rn FROM defect_reports) WHERE rn = 1
)
SELECT t.id, t.ticket_no,
       CASE t.bill_status WHEN 'A' THEN 'processing' WHEN 'B' THEN 'diagnosing' WHEN 'C' THEN 'accepted'
            WHEN 'D' THEN 'rectifying' WHEN 'F' THEN 'in acceptance' WHEN 'G' THEN 'incomplete'
            WHEN 'H' THEN 'finished' ELSE t.bill_status END AS treatment_status,
       r.id AS report_id,
       CASE r.bill_status WHEN 'A' THEN 'draft' WHEN 'B' THEN 'awaiting response' WHEN 'C' THEN 'responded'
            WHEN 'D' THEN 'transferring' WHEN 'E' THEN 'handled' WHEN 'F' THEN 'closed' ELSE r.bill_status END AS report_status,
       r.project, r.reporter,
       greatest(t.modified_at, coalesce(r.modified_at, t.modified_at)) AS version_at,
       greatest(t.modified_at, coalesce(r.modified_at, t.modified_at)) > TIMESTAMP '2024-12-01 00:00:00' AS refetched
FROM defect_treatments t LEFT JOIN rep r ON r.ticket_no = t.ticket_no
