SELECT row_number() OVER (ORDER BY avg_kda DESC NULLS FIRST, player_name)::INT AS place, *
FROM (
    SELECT player_name, round(sum(cents) / count(cents)) / 100 AS avg_kda,
        count(*) AS matches_played
    FROM {{rated_facts}} JOIN known_players USING (account_id)
    GROUP BY player_name
)
WHERE matches_played > 5
QUALIFY place <= 10
