SELECT project, vehicle, count(*)::BIGINT AS value
FROM permits
WHERE planned_start >= TIMESTAMP '2024-12-01 00:00:00' AND (bill_status IS NULL OR bill_status <> 'A')
  AND project IS NOT NULL AND regexp_replace(project, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') <> ''
GROUP BY project, vehicle
