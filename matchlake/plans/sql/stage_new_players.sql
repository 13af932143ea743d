SELECT account_id, batch_id, fetch_id, raw_json
FROM {{profiles}} ANTI JOIN known_players USING (account_id)
WHERE copy = 1
