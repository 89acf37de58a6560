WITH creators AS (SELECT creator, min(seq) AS gmin FROM wire_positions GROUP BY creator),
ranked AS (SELECT creator, gmin, row_number() OVER (ORDER BY gmin) AS creator_rank FROM creators),
items AS (
  SELECT r.creator_rank, 1 + row_number() OVER (PARTITION BY r.creator_rank ORDER BY p.seq) AS row_no,
         p.position AS "left", p.connector AS "right"
  FROM wire_positions p JOIN ranked r ON p.creator IS NOT DISTINCT FROM r.creator
)
SELECT creator_rank::BIGINT AS creator_rank, 1::BIGINT AS row_no, creator AS "left", '' AS "right" FROM ranked
UNION ALL
SELECT creator_rank::BIGINT, row_no::BIGINT, "left", "right" FROM items
