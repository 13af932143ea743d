SELECT * FROM match_history ANTI JOIN team_match_history USING (match_id)
