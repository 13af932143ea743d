-- The distinct heroes of the winning and the losing side of each match.
SELECT DISTINCT match_id, win_flag, hero_id
FROM player_match_history
WHERE win_flag IS NOT NULL AND hero_id > 0
