SELECT team_id, batch_id, fetch_id, raw_json
FROM {{team_documents}} ANTI JOIN known_teams USING (team_id)
