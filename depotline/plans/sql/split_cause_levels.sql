SELECT id,
  CASE WHEN cause IS NULL THEN NULL
       WHEN instr(cause, '.') > 0 THEN split_part(cause, '.', 1)
       WHEN instr(cause, '_') > 0 THEN split_part(cause, '_', 1)
       ELSE cause END AS cause_l1,
  CASE WHEN cause IS NULL THEN NULL
       WHEN instr(cause, '.') > 0 THEN split_part(cause, '.', 2)
       WHEN instr(cause, '_') > 0 THEN split_part(cause, '_', 2)
       ELSE '' END AS cause_l2
FROM defect_treatments
