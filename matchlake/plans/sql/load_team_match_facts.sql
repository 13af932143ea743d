SELECT * EXCLUDE (batch_id) FROM {{landed_team_facts}} ANTI JOIN team_match_history USING (match_id)
