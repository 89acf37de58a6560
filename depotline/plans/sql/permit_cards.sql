SELECT 1::INT AS idx, 'on_site' AS title,
       count(*) FILTER (WHERE work_status IN ('entered', 'working', 'temporarily out', 'work finished'))::BIGINT AS value
FROM permits WHERE bill_status = 'C'
UNION ALL
SELECT 2::INT, 'on_site_indoors',
       count(*) FILTER (WHERE work_status IN ('entered', 'working', 'temporarily out', 'work finished')
                          AND location IS NOT NULL AND location <> 'outdoors')::BIGINT
FROM permits WHERE bill_status = 'C'
UNION ALL
SELECT 3::INT, 'temporarily_out', count(*) FILTER (WHERE work_status = 'temporarily out')::BIGINT
FROM permits WHERE bill_status = 'C'
