SELECT match_id, account_id, hero_id, start_time, team_id, win_flag, kda, kills, deaths, assists,
    total_gold, total_xp,
    list_sum([0, tower_kills, ancient_kills, roshan_kills])::BIGINT AS objectives,
    ifnull(tower_kills, 0) AS tower_kills,
    ifnull(ancient_kills, 0) AS ancient_kills,
    kills AS hero_kills,
    ifnull(hero_damage, 0) AS hero_damage,
    ifnull(actions_per_min, 0) AS actions_per_minute,
    ifnull(COLUMNS('item_[0-5]'), 0) AS '\0'
FROM {{landed_player_facts}}
