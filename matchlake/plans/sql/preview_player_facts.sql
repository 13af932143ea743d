SELECT match_id, account_id, hero_id, start_time, team_id, win_flag, cents / 100 AS kda,
    kills, deaths, assists, total_gold, total_xp,
    list_sum([0, tower_kills, ancient_kills, roshan_kills])::BIGINT AS objectives,
    tower_kills, ancient_kills, kills AS hero_kills, hero_damage, actions_per_minute,
    COLUMNS('item_[0-5]')
FROM {{rated_facts}}
QUALIFY row_number() OVER (ORDER BY match_id, account_id) <= 10
