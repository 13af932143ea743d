SELECT match_id, team_id, start_time, count(*) OVER recent AS prior_matches,
    round(10000 * sum(if(win_flag, 1, 0)) OVER recent / prior_matches) / 100 AS prior_win_rate,
    start_time - max(start_time) OVER ever AS rest_seconds
FROM team_match_history JOIN match_history USING (match_id)
WHERE start_time IS NOT NULL
WINDOW
    team AS (PARTITION BY team_id ORDER BY start_time),
    recent AS (team RANGE BETWEEN 6048000 PRECEDING AND 1 PRECEDING),
    ever AS (team RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
