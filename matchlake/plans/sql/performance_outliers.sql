SELECT match_id, account_id, hero_id, 60 * kills::BIGINT / duration AS kills_per_minute,
    (kills_per_minute - avg(kills_per_minute) OVER hero)
        / nullif(stddev_pop(kills_per_minute) OVER hero, 0) AS z_score
FROM player_match_history JOIN match_history USING (match_id)
WHERE hero_id > 0 AND kills IS NOT NULL AND duration > 0
WINDOW hero AS (PARTITION BY hero_id)
QUALIFY z_score > 3.5
