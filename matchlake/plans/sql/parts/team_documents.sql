-- Each team's first valid fetch.
SELECT key_id AS team_id, batch_id, fetch_id, raw_json, doc ->> 'name' AS name
FROM {{documents}}
WHERE source = 'team' AND copy = 1
