SELECT team_id, lineup, count(*) AS matches, count(*) FILTER (won) AS wins,
    round(10000 * wins / matches) / 100 AS win_rate,
    min(earliest) AS first_start_time, max(latest) AS last_start_time
FROM (
    SELECT team_id, string_agg(account_id::VARCHAR, ',' ORDER BY account_id) AS lineup,
        count(*) FILTER (win_flag) = 5 AS won, min(start_time) AS earliest,
        max(start_time) AS latest
    FROM player_match_history
    WHERE team_id > 0
    GROUP BY match_id, team_id
    HAVING count(*) = 5
)
GROUP BY team_id, lineup
