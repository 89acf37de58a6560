WITH pieces AS (
  SELECT unnest(string_split(hazards, ',')) AS piece
  FROM permits
  WHERE planned_start >= TIMESTAMP '2024-12-01 00:00:00' AND hazards IS NOT NULL
), tags AS (
  SELECT regexp_replace(piece, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS tag FROM pieces
)
SELECT tag, count(*)::BIGINT AS value FROM tags WHERE tag <> '' GROUP BY tag
