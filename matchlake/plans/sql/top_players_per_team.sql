SELECT team_id,
    row_number() OVER (PARTITION BY team_id ORDER BY avg_kda DESC, account_id)::INT AS place,
    account_id, player_name, avg_kda, rated_matches
FROM (
    SELECT team_id, account_id, round(sum(cents) / count(*)) / 100 AS avg_kda,
        count(*) AS rated_matches
    FROM {{rated_facts}}
    WHERE team_id > 0 AND cents IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN known_players USING (account_id)
QUALIFY place <= 3
