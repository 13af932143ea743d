SELECT 'dim_players' AS table_name, count(*) AS row_count FROM known_players
UNION ALL SELECT 'dim_heroes', count(*) FROM known_heroes
UNION ALL SELECT 'dim_teams', count(*) FROM known_teams
UNION ALL SELECT 'fact_matches', count(*) FROM match_history
UNION ALL SELECT 'fact_team_match_stats', count(*) FROM team_match_history
UNION ALL SELECT 'fact_player_match_stats', count(*) FROM player_match_history
