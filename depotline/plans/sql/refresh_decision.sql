WITH a AS (SELECT DISTINCT id, worked_at, worker, hours, extra_hours FROM work_report_snaps WHERE snap_no = 1),
b AS (SELECT DISTINCT id, worked_at, worker, hours, extra_hours FROM work_report_snaps WHERE snap_no = 2),
differing AS (
  SELECT DISTINCT id FROM ((SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a))
),
diff AS (
  SELECT d.id,
         CASE WHEN d.id NOT IN (SELECT id FROM a) THEN 'new'
              WHEN d.id NOT IN (SELECT id FROM b) THEN 'deleted' ELSE 'changed' END AS change_type
  FROM differing d
),
c AS (
  SELECT count(*) FILTER (WHERE change_type = 'new')::BIGINT AS n_new,
         count(*) FILTER (WHERE change_type = 'deleted')::BIGINT AS n_deleted,
         count(*) FILTER (WHERE change_type = 'changed')::BIGINT AS n_changed
  FROM diff
)
SELECT n_new, n_deleted, n_changed,
       CASE WHEN n_new + n_changed >= 2000 THEN 'full' ELSE 'incremental' END AS mode,
       CASE WHEN n_new + n_changed >= 2000 THEN 'threshold' ELSE 'none' END AS reason
FROM c
