SELECT match_id, account_id, team_id, facts.win_flag, kda,
    coalesce(personaname, 'Unknown Player') AS player_name, hero_name, duration,
    coalesce(name, 'Team ' || team_id) AS team_name, total_matches, gold_earned
FROM {{landed_player_rows}} AS facts
JOIN (SELECT account_id, personaname FROM {{sightings}}) USING (account_id)
JOIN (SELECT match_id, duration FROM {{landed_matches}}) USING (match_id)
LEFT JOIN {{listed_heroes}} AS heroes USING (hero_id)
LEFT JOIN {{team_documents}} USING (team_id)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY team_id) AS total_matches FROM {{landed_team_facts}}
) USING (match_id, team_id)
WHERE facts.hero_id IS NULL OR heroes.hero_id IS NOT NULL
