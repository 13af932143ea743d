SELECT hero_id,
    row_number() OVER (PARTITION BY hero_id ORDER BY win_rate, games DESC, opponent_id)::INT
        AS place,
    opponent_id, games, wins, win_rate
FROM (
    SELECT own.hero_id, other.hero_id AS opponent_id, count(*) AS games,
        count(*) FILTER (own.win_flag) AS wins, round(10000 * wins / games) / 100 AS win_rate
    FROM {{drafted}} AS own JOIN {{drafted}} AS other USING (match_id)
    WHERE own.win_flag <> other.win_flag AND own.hero_id <> other.hero_id
    GROUP BY own.hero_id, opponent_id
    HAVING games >= 5
)
QUALIFY place <= 5
