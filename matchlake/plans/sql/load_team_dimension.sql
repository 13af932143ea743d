SELECT team_id,
    if(seen, coalesce(name, stored.team_name, 'Team ' || team_id), stored.team_name) AS team_name,
    if(seen, 'unknown', stored.region) AS region,
    if(seen, if(stored.team_id IS NULL, 'inserted', 'updated'), 'kept') AS action
FROM known_teams AS stored
FULL JOIN (
    SELECT DISTINCT unnest([radiant_team_id, dire_team_id]) AS team_id, true AS seen
    FROM {{landed_matches}}
) USING (team_id)
LEFT JOIN {{team_documents}} USING (team_id)
WHERE team_id IS NOT NULL
