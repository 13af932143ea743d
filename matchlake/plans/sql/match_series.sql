WITH paused AS (
    SELECT *, start_time - lag(start_time)
        OVER (PARTITION BY team_a, team_b ORDER BY start_time, match_id) AS pause
    FROM {{meetings}}
    WHERE start_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 10800)
        OVER (PARTITION BY team_a, team_b ORDER BY start_time, match_id) AS series
    FROM paused
)
SELECT first(match_id ORDER BY start_time, match_id) AS series_id, team_a, team_b,
    min(start_time) AS start_time, count(*) AS games,
    count(*) FILTER (victor = team_a) AS a_wins, count(*) FILTER (victor = team_b) AS b_wins,
    CASE WHEN a_wins > b_wins THEN team_a WHEN b_wins > a_wins THEN team_b END AS winner
FROM numbered
GROUP BY team_a, team_b, series
