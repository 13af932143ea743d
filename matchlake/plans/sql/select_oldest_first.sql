SELECT team_id, match_id,
    row_number() OVER (PARTITION BY team_id ORDER BY start_time, list_position)::INT AS pick,
    start_time,
    greatest(count(*) OVER (PARTITION BY team_id) - batch_limit, 0) AS waiting
FROM {{listing_statuses}}
WHERE status = 'New'
QUALIFY pick <= batch_limit
