SELECT region, patch, hero_main_role, count(*) AS picks,
    count(*) FILTER (games.win_flag) AS wins, count(*) FILTER (is_pro) AS pro_picks,
    max(cents) / 100 AS best_kda
FROM {{rated_facts}}
JOIN {{team_games}} AS games USING (match_id, team_id)
JOIN known_heroes USING (hero_id)
LEFT JOIN known_players USING (account_id)
GROUP BY ALL
