SELECT hero_name, round(10000 * count(*) FILTER (win_flag) / count(*)) / 100 AS win_rate,
    count(*) AS total_matches_played
FROM player_match_history JOIN known_heroes USING (hero_id)
WHERE team_id = 2163
GROUP BY hero_name
HAVING total_matches_played >= 5
