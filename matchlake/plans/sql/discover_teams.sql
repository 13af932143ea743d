SELECT team_id, count(DISTINCT match_id) AS matches, min(batch_id) AS first_batch_id,
    team_id IN (SELECT team_id FROM {{team_documents}}) AS has_document
FROM (SELECT *, unnest([radiant_team_id, dire_team_id]) AS team_id FROM {{landed_matches}})
ANTI JOIN known_teams USING (team_id)
WHERE team_id <> 0
GROUP BY team_id
