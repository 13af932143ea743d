-- Every valid match fetch with its typed fields.
SELECT key_id AS match_id, batch_id, fetch_id, fetched_at, copy, doc,
    unnest(json_transform(doc, '{
        "start_time": "BIGINT", "duration": "INT", "game_mode": "INT",
        "radiant_team_id": "BIGINT", "dire_team_id": "BIGINT", "first_blood_time": "INT",
        "teamfights": ["JSON"], "radiant_win": "BOOLEAN", "version": "INT", "patch": "INT"
    }'))
FROM {{documents}}
WHERE source = 'match'
