-- Every valid fetch of an identified player.
SELECT key_id AS account_id, batch_id, fetch_id, raw_json, copy,
    coalesce(doc ->> '$.profile.personaname', 'Unknown Player') AS player_name,
    doc ->> '$.profile.loccountrycode' AS country_code,
    unnest(json_transform(json_extract(doc, '$.profile'), '{
        "is_pro": "BOOLEAN", "last_login": "BIGINT", "full_history_time": "BIGINT",
        "last_match_time": "BIGINT", "profileurl": "VARCHAR"
    }'))
FROM {{documents}}
WHERE source = 'player' AND key_id > 0 AND key_id <> 4294967295
