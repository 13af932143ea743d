SELECT match_id, batch_id, fetch_id, strlen(doc) AS raw_bytes
FROM {{landed_matches}} ANTI JOIN match_history USING (match_id)
