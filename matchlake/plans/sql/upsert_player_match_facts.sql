SELECT match_id, account_id, hero_id, start_time, team_id, win_flag, kills, deaths, assists,
    total_gold, total_xp, if(landed, ifnull(hero_damage, 0), hero_damage) AS hero_damage,
    if(landed, if(count(*) OVER one_key = 2, 'updated', 'inserted'), 'kept') AS action
FROM (
    SELECT *, true AS landed FROM {{landed_player_facts}}
    UNION ALL BY NAME SELECT *, false AS landed FROM player_match_history
)
WINDOW one_key AS (PARTITION BY match_id, account_id)
QUALIFY landed = max(landed) OVER one_key
