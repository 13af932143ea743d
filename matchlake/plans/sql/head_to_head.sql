SELECT team_a, team_b, count(*) AS matches,
    count(*) FILTER (victor = team_a) AS a_wins, count(*) FILTER (victor = team_b) AS b_wins,
    max(start_time) AS last_start_time,
    last(victor ORDER BY start_time, match_id)
        FILTER (victor IS NOT NULL AND start_time IS NOT NULL) AS last_winner
FROM {{meetings}}
GROUP BY ALL
