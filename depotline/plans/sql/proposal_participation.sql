WITH codes AS (SELECT *, CASE WHEN length(rtrim(employee_no, ' ')) = 5 THEN 'E0' || employee_no ELSE employee_no END AS code FROM staff),
person AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY code ORDER BY CASE WHEN is_primary THEN 1 ELSE 0 END DESC, modified_at DESC, id DESC) AS rn
    FROM codes WHERE code IS NOT NULL) WHERE rn = 1
),
month AS (SELECT * FROM proposals WHERE submitted_at >= TIMESTAMP '2024-12-01 00:00:00'),
pieces AS (
  SELECT id, proposer_no AS name FROM month
  UNION ALL SELECT id, regexp_replace(unnest(string_split(co_proposers, ',')), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') FROM month
),
named AS (
  SELECT DISTINCT id, CASE WHEN length(rtrim(name, ' ')) = 5 THEN 'E0' || name ELSE name END AS code FROM pieces WHERE name <> ''
)
SELECT p.org_l1, p.org_l2, count(DISTINCT p.code)::BIGINT AS headcount, count(DISTINCT n.code)::BIGINT AS participants,
       count(DISTINCT n.id)::BIGINT AS n_proposals, 100.0 * count(DISTINCT n.code) / count(DISTINCT p.code) AS rate
FROM person p LEFT JOIN named n ON n.code = p.code
GROUP BY p.org_l1, p.org_l2
