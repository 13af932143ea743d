-- Every player entry of the landed matches.
SELECT *, coalesce(account_id > 0 AND account_id <> 4294967295, false) AS identified
FROM (
    SELECT *, unnest(json_transform(entry, '{
        "account_id": "BIGINT", "hero_id": "BIGINT", "player_slot": "INT", "kills": "INT",
        "deaths": "INT", "assists": "INT", "total_gold": "INT", "total_xp": "INT",
        "tower_kills": "INT", "ancient_kills": "INT", "roshan_kills": "INT",
        "hero_damage": "INT", "actions_per_min": "INT", "item_0": "INT", "item_1": "INT",
        "item_2": "INT", "item_3": "INT", "item_4": "INT", "item_5": "INT"
    }'))
    FROM (
        SELECT match_id, batch_id, start_time, radiant_team_id, dire_team_id, radiant_win,
            unnest(json_extract(doc, '$.players[*]')) AS entry,
            generate_subscripts(json_extract(doc, '$.players[*]'), 1) AS list_position
        FROM {{landed_matches}}
    )
)
