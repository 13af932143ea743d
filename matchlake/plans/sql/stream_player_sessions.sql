WITH paused AS (
    SELECT *,
        start_time - lag(start_time) OVER (PARTITION BY account_id ORDER BY start_time) AS pause
    FROM player_match_history
    WHERE start_time IS NOT NULL
)
SELECT account_id, min(start_time) AS session_start, max(start_time) AS session_end,
    count(*) AS matches, count(*) FILTER (win_flag) AS wins
FROM (
    SELECT *,
        count(*) FILTER (pause > 7200) OVER (PARTITION BY account_id ORDER BY start_time) AS breaks
    FROM paused
)
GROUP BY account_id, breaks
