-- What is stored about each listed team.
SELECT team_id,
    count(DISTINCT match_id) AS stored_matches,
    coalesce(max(start_time), 0) AS high_water_mark,
    if(stored_matches = 0, 'initial', 'incremental') AS load_mode,
    if(stored_matches = 0, 50, 3) AS batch_limit
FROM (SELECT DISTINCT team_id FROM listing_payloads)
LEFT JOIN (SELECT *, unnest([radiant_team_id, dire_team_id]) AS team_id FROM match_history)
    USING (team_id)
GROUP BY team_id
