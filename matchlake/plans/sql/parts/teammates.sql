-- Every two accounts that shared a side, in both directions.
SELECT DISTINCT one.account_id, other.account_id AS mate
FROM player_match_history AS one JOIN player_match_history AS other USING (match_id, team_id)
WHERE team_id > 0
