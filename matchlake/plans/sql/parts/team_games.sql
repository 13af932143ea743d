-- Each team fact with its team and its match.
SELECT *
FROM team_match_history
JOIN known_teams USING (team_id)
JOIN match_history USING (match_id)
