SELECT account_id, player_name, count(*) AS matches, count(*) FILTER (win_flag) AS wins,
    count(DISTINCT team_id) FILTER (team_id > 0) AS teams,
    round(sum(cents) / count(cents)) / 100 AS avg_kda,
    sum(list_sum([0, tower_kills, ancient_kills, roshan_kills]))::BIGINT AS objectives,
    first(hero_id ORDER BY picks DESC, hero_id) FILTER (hero_id > 0) AS main_hero_id,
    max(start_time) AS last_start_time
FROM (SELECT *, count(*) OVER (PARTITION BY account_id, hero_id) AS picks FROM {{rated_facts}})
LEFT JOIN known_players USING (account_id)
GROUP BY account_id, player_name
