SELECT row_number() OVER (ORDER BY avg_kda DESC NULLS FIRST, player_name)::INT AS place, *
FROM (
    SELECT player_name, round(sum(cents) / count(cents)) / 100 AS avg_kda
    FROM {{rated_facts}} JOIN known_players USING (account_id)
    WHERE team_id = 2163
    GROUP BY player_name
)
QUALIFY place <= 3
