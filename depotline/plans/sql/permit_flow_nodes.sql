WITH m AS (
  SELECT company, location FROM permits
  WHERE planned_start >= TIMESTAMP '2024-12-01 00:00:00' AND (bill_status IS NULL OR bill_status <> 'A')
)
SELECT DISTINCT 'company' AS kind, company AS name FROM m
UNION ALL
SELECT DISTINCT 'location' AS kind, location AS name FROM m
