SELECT floor(start_time / 86400)::BIGINT * 86400 AS day_start, hero_id, hero_name,
    count(*) AS picks, count(*) FILTER (win_flag) AS wins
FROM player_match_history JOIN known_heroes USING (hero_id)
WHERE start_time IS NOT NULL
GROUP BY ALL
