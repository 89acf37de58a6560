WITH person AS (
  SELECT employee_no, name, org_l1, org_l2, team FROM (
    SELECT *, row_number() OVER (
      PARTITION BY employee_no
      ORDER BY CASE WHEN is_primary THEN 1 ELSE 0 END DESC, modified_at DESC, id DESC) AS rn
    FROM staff WHERE employee_no IS NOT NULL) WHERE rn = 1
),
m AS (
  SELECT p.*, person.org_l2 AS unit FROM permits p LEFT JOIN person ON p.contact_no = person.employee_no
  WHERE p.planned_start >= TIMESTAMP '2024-12-01 00:00:00'
)
SELECT 'contact_unit' AS dimension, unit AS label, count(*)::BIGINT AS value FROM m WHERE unit IS NOT NULL GROUP BY unit
UNION ALL
SELECT 'basis', basis, count(*)::BIGINT FROM m
WHERE basis IS NOT NULL AND regexp_replace(basis, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') <> '' GROUP BY basis
UNION ALL
SELECT 'location', location, count(*)::BIGINT FROM m WHERE location IS NOT NULL GROUP BY location
