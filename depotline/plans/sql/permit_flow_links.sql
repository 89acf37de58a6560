SELECT location AS source, company AS target, count(*)::BIGINT AS value
FROM permits
WHERE planned_start >= TIMESTAMP '2024-12-01 00:00:00' AND (bill_status IS NULL OR bill_status <> 'A')
GROUP BY location, company
