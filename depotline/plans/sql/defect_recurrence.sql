WITH report AS (
  SELECT ticket_no, created_at, coalesce(project_short, project) AS project FROM defect_reports
  QUALIFY row_number() OVER (PARTITION BY ticket_no ORDER BY id DESC) = 1
),
treatment AS (
  SELECT ticket_no, audited_at, coalesce(component, inherited_component) AS component,
         CASE WHEN contains(cause, '.') THEN split_part(cause, '.', 1) ELSE split_part(cause, '_', 1) END AS cause_l1,
         CASE WHEN contains(cause, '.') THEN split_part(cause, '.', 2) ELSE split_part(cause, '_', 2) END AS cause_l2
  FROM defect_treatments QUALIFY row_number() OVER (PARTITION BY ticket_no ORDER BY id DESC) = 1
),
tickets AS (
  SELECT * FROM report JOIN treatment USING (ticket_no)
  WHERE regexp_matches(project, '[^\s\x{3000}]') AND regexp_matches(component, '[^\s\x{3000}]') AND regexp_matches(cause_l1, '[^\s\x{3000}]')
)
SELECT a.ticket_no, a.project, a.component, a.cause_l1, a.cause_l2, a.audited_at AS repaired_at, count(b.ticket_no) AS n_again,
       arg_min(b.ticket_no, (b.created_at, b.ticket_no)) AS next_ticket_no, min(b.created_at) AS next_at
FROM tickets a LEFT JOIN tickets b
  ON b.project = a.project AND b.component = a.component AND b.cause_l1 = a.cause_l1 AND b.cause_l2 = a.cause_l2
 AND b.ticket_no <> a.ticket_no AND b.created_at > a.audited_at AND b.created_at <= a.audited_at + INTERVAL 720 HOUR
WHERE a.audited_at IS NOT NULL
GROUP BY a.ticket_no, a.project, a.component, a.cause_l1, a.cause_l2, a.audited_at
