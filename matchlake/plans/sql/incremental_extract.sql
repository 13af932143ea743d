SELECT team_id, match_id, pick, chosen.start_time, fetch_id,
    if(fetch_id IS NULL, 'missing', 'staged') AS status
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY team_id ORDER BY start_time DESC, list_position)::INT
            AS pick
    FROM {{listing_statuses}}
    WHERE status = 'New'
) AS chosen
LEFT JOIN {{landed_matches}} USING (match_id)
WHERE pick <= batch_limit
