-- The checked fields of each document, grouped by the object that holds them.
SELECT source, holder, unnest(string_split(names, ' ')) AS name, kind
FROM (VALUES
    ('match', '', 'match_id radiant_team_id dire_team_id', 'bigint'),
    ('match', '', 'start_time', 'epoch'),
    ('match', '', 'radiant_win', 'boolean'),
    ('match', '', 'duration game_mode first_blood_time version patch', 'int'),
    ('match', '', 'radiant_score dire_score tower_status_radiant tower_status_dire', 'int'),
    ('match', '', 'barracks_status_radiant barracks_status_dire', 'int'),
    ('match', '', 'teamfights', 'array'),
    ('match', '', 'players', 'objects'),
    ('match', 'players.', 'account_id hero_id', 'bigint'),
    ('match', 'players.', 'player_slot kills deaths assists total_gold total_xp', 'int'),
    ('match', 'players.', 'tower_kills ancient_kills roshan_kills hero_damage', 'int'),
    ('match', 'players.', 'actions_per_min item_0 item_1 item_2 item_3 item_4 item_5', 'int'),
    ('team', '', 'team_id', 'bigint'),
    ('player', '', 'profile', 'object'),
    ('player', 'profile.', 'account_id', 'bigint'),
    ('player', 'profile.', 'is_pro', 'boolean'),
    ('player', 'profile.', 'last_login full_history_time last_match_time', 'epoch'),
    ('player', 'profile.', 'loccountrycode', 'country')
) AS fields (source, holder, names, kind)
