WITH moves AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id)
        OVER (PARTITION BY account_id ORDER BY start_time, match_id) AS moved
    FROM player_match_history
    WHERE team_id > 0 AND start_time IS NOT NULL
),
stints AS (
    SELECT account_id, stint, team_id, count(*) AS matches,
        min(start_time) AS first_start_time, max(start_time) AS last_start_time
    FROM (
        SELECT *, count(*) FILTER (moved)
            OVER (PARTITION BY account_id ORDER BY start_time, match_id)::INT AS stint
        FROM moves
    )
    GROUP BY ALL
)
SELECT *, lead(team_id) OVER career AS next_team_id, lead(first_start_time) OVER career AS valid_to
FROM stints
WINDOW career AS (PARTITION BY account_id ORDER BY stint)
