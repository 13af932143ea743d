SELECT count(*) AS match_rows,
    (SELECT count(*) FROM team_match_history) AS team_rows,
    (SELECT count(*) FROM player_match_history) AS player_rows,
    count(*) FILTER (pending) AS pending_matches,
    count(*) FILTER (pending AND (radiant_team_id > 0 OR dire_team_id > 0)) AS loadable_matches,
    count(*) FILTER (playerless) AS playerless_matches,
    coalesce(max(start_time), 0) AS high_water_mark
FROM (
    SELECT *, match_id NOT IN (SELECT match_id FROM team_match_history) AS pending,
        match_id NOT IN (SELECT match_id FROM player_match_history) AS playerless
    FROM match_history
)
