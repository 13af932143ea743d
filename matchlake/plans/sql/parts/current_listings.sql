-- The usable entries among the first 100 of each team's latest listing.
SELECT team_id, match_id, list_position, start_time
FROM {{listing_entries}}
WHERE age = 1 AND list_position <= 100 AND match_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id, match_id ORDER BY list_position) = 1
