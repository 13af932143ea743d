SELECT
    CASE
        WHEN start_time BETWEEN 0 AND 253402300799
            THEN strftime(make_timestamp(start_time * 1000000), '%Y-%m')
        ELSE 'unknown'
    END AS match_month,
    count(*) AS player_rows, count(DISTINCT match_id) AS matches,
    count(player_name || team_name || hero_name) AS named_rows, sum(cents) / 100 AS kda_sum
FROM {{rated_facts}}
LEFT JOIN known_players USING (account_id)
LEFT JOIN known_teams USING (team_id)
LEFT JOIN known_heroes USING (hero_id)
GROUP BY match_month
