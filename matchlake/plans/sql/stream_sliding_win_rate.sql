WITH sides AS (
    SELECT start_time, radiant_team_id AS team_id, radiant_win AS won FROM match_history
    UNION ALL
    SELECT start_time, nullif(dire_team_id, radiant_team_id), NOT radiant_win FROM match_history
)
SELECT team_id, (floor(start_time / 604800)::BIGINT - weeks_in) * 604800 AS window_start,
    count(*) AS matches, round(10000 * count(*) FILTER (won) / matches) / 100 AS win_rate
FROM (SELECT *, unnest(range(10)) AS weeks_in FROM sides)
WHERE start_time IS NOT NULL AND team_id > 0
GROUP BY team_id, window_start
