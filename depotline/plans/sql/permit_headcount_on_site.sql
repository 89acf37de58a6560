SELECT company, location, count(*)::BIGINT AS permits, coalesce(sum(headcount), 0)::BIGINT AS headcount,
       count(*) FILTER (WHERE work_status = 'temporarily out')::BIGINT AS permits_temporarily_out
FROM permits
WHERE bill_status = 'C' AND work_status IN ('entered', 'working', 'temporarily out', 'work finished')
GROUP BY company, location
