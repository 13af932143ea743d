SELECT team_name, round(10000 * count(*) FILTER (win_flag) / count(*)) / 100 AS win_rate,
    count(DISTINCT match_id) AS matches_played
FROM {{team_games}}
WHERE start_time >= 1713484800 AND team_id = 2163
GROUP BY team_name
