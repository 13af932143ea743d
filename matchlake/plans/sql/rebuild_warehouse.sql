SELECT 'dim_heroes' AS table_name, count(*) AS row_count FROM {{listed_heroes}}
UNION ALL
SELECT 'dim_players', count(*)
FROM (SELECT account_id FROM {{profiles}} UNION SELECT account_id FROM {{sightings}})
UNION ALL
SELECT 'dim_teams', count(DISTINCT team_id)
FROM (SELECT unnest([radiant_team_id, dire_team_id]) AS team_id FROM {{landed_matches}})
UNION ALL
SELECT 'fact_matches', count(*) FROM {{landed_matches}}
UNION ALL
SELECT 'fact_team_match_stats', count(*) FROM {{landed_team_facts}}
UNION ALL
SELECT 'fact_player_match_stats', count(*) FROM {{landed_player_rows}}
WHERE hero_id IS NULL OR hero_id IN (SELECT hero_id FROM {{listed_heroes}})
