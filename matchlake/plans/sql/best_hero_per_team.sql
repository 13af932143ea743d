SELECT team_id, hero_id, hero_name, count(*) AS picks,
    round(10000 * count(*) FILTER (win_flag) / picks) / 100 AS win_rate
FROM player_match_history JOIN known_heroes USING (hero_id)
WHERE team_id > 0
GROUP BY team_id, hero_id, hero_name
HAVING picks >= 5
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY win_rate DESC, picks DESC, hero_id) = 1
