-- Each currently listed match with its status and its team's batch limit.
SELECT team_id, match_id, list_position, start_time, batch_limit,
    CASE
        WHEN match_id IN (SELECT match_id FROM match_history) THEN 'Already exists'
        WHEN start_time > high_water_mark THEN 'New'
        ELSE 'Too old'
    END AS status
FROM {{current_listings}} JOIN {{load_states}} USING (team_id)
