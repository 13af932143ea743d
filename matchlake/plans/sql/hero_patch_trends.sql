SELECT patch, hero_id, hero_main_role, count(*) AS picks,
    round(10000 * count(DISTINCT match_id) / patch_matches) / 100 AS pick_rate,
    round(10000 * count(*) FILTER (win_flag) / picks) / 100 AS win_rate,
    lag(win_rate) OVER (PARTITION BY hero_id ORDER BY patch) AS previous_win_rate,
    rank() OVER (PARTITION BY patch, hero_main_role ORDER BY picks DESC)::INT AS role_rank
FROM player_match_history
JOIN (SELECT *, count(*) OVER (PARTITION BY patch) AS patch_matches FROM match_history)
    USING (match_id)
JOIN known_heroes USING (hero_id)
WHERE patch IS NOT NULL
GROUP BY patch, hero_id, hero_main_role, patch_matches
