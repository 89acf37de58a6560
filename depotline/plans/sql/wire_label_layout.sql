WITH specs(spec) AS (VALUES ('4.8 yellow'), ('4.8 white'), ('6.4 yellow'), ('6.4 white'), ('6.4 red'),
  ('9.5 yellow'), ('9.5 white'), ('9.5 red'), ('12.7 yellow'), ('12.7 white'), ('12.7 red'),
  ('19.0 yellow'), ('19.0 white'), ('19.0 red'), ('25.4 white'), ('25.4 red')),
known AS (SELECT * FROM wire_labels WHERE spec IN (SELECT spec FROM specs)),
groups AS (SELECT spec, project, creator, min(seq) AS gmin FROM known GROUP BY spec, project, creator),
body AS (
  SELECT spec, gmin, 0 AS kind, gmin AS seq, project AS upper, creator AS lower FROM groups
  UNION ALL
  SELECT k.spec, g.gmin, 1, k.seq, k.upper, k.lower FROM known k
  JOIN groups g ON g.spec = k.spec AND g.project IS NOT DISTINCT FROM k.project AND g.creator IS NOT DISTINCT FROM k.creator
),
numbered AS (
  SELECT spec, 1 + row_number() OVER (PARTITION BY spec ORDER BY gmin, kind, seq) AS row_no, upper, lower FROM body
  UNION ALL SELECT spec, 1, spec, spec FROM specs
)
SELECT spec, 'upper' AS col, row_no::BIGINT AS row_no, upper AS value FROM numbered
UNION ALL
SELECT spec, 'lower', row_no::BIGINT, lower FROM numbered
