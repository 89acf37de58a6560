SELECT id, day, is_rest, CASE WHEN swapped_with = DATE '9999-12-31' THEN NULL ELSE swapped_with END AS swapped_with, note
FROM holiday_overrides
