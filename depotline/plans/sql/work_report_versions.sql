WITH snaps AS (SELECT snap_no, row_number() OVER (ORDER BY snap_no) AS place FROM (SELECT DISTINCT snap_no FROM work_report_snaps)),
lines AS (SELECT DISTINCT id, worked_at, worker, hours, extra_hours FROM work_report_snaps),
counted AS (SELECT id, worked_at, worker, hours, extra_hours, snap_no, count(*) AS copies FROM work_report_snaps GROUP BY ALL),
-- every line at every snapshot, absent ones with no copies
states AS (
  SELECT l.*, s.place, s.snap_no, coalesce(c.copies, 0) AS copies
  FROM lines l CROSS JOIN snaps s LEFT JOIN counted c
    ON c.snap_no = s.snap_no AND c.id = l.id AND c.worked_at = l.worked_at AND c.worker = l.worker AND c.hours = l.hours
   AND c.extra_hours IS NOT DISTINCT FROM l.extra_hours
),
changes AS (
  SELECT * FROM (SELECT *, lag(copies, 1, 0) OVER (PARTITION BY id, worked_at, worker, hours, extra_hours ORDER BY place) AS before FROM states)
  WHERE copies <> before
),
runs AS (SELECT *, lead(snap_no) OVER (PARTITION BY id, worked_at, worker, hours, extra_hours ORDER BY place) AS to_snap FROM changes)
SELECT id, worked_at, worker, hours, extra_hours, copies, snap_no AS from_snap, to_snap FROM runs WHERE copies > 0
