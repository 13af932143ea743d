SELECT match_id, listed.start_time, listing_teams, fetch_id,
    if(fetch_id IS NULL, 'refetch', 'load') AS action
FROM (
    SELECT match_id, min(start_time) AS start_time, count(DISTINCT team_id) AS listing_teams
    FROM {{listing_entries}} ANTI JOIN match_history USING (match_id)
    WHERE match_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY match_id
) AS listed
LEFT JOIN {{landed_matches}} USING (match_id)
