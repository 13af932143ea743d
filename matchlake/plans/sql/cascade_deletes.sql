WITH matches AS NOT MATERIALIZED (
    SELECT match_id FROM match_history SEMI JOIN delete_requests USING (match_id)
),
players AS NOT MATERIALIZED (
    SELECT account_id FROM known_players SEMI JOIN delete_requests USING (account_id)
),
teams AS NOT MATERIALIZED (
    SELECT team_id FROM known_teams SEMI JOIN delete_requests USING (team_id)
),
heroes AS NOT MATERIALIZED (
    SELECT hero_id FROM known_heroes SEMI JOIN delete_requests USING (hero_id)
),
fates (table_name, deleted, cleared) AS (
    SELECT 'match_history', match_id IN (FROM matches), false FROM match_history
    UNION ALL SELECT 'known_players', account_id IN (FROM players), false FROM known_players
    UNION ALL SELECT 'known_teams', team_id IN (FROM teams), false FROM known_teams
    UNION ALL SELECT 'known_heroes', hero_id IN (FROM heroes), false FROM known_heroes
    UNION ALL
    SELECT 'team_match_history', match_id IN (FROM matches) OR team_id IN (FROM teams), false
    FROM team_match_history
    UNION ALL
    SELECT 'player_match_history', match_id IN (FROM matches) OR account_id IN (FROM players),
        team_id IN (FROM teams) OR hero_id IN (FROM heroes)
    FROM player_match_history
)
SELECT table_name, count(deleted) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
    count(*) FILTER (cleared AND NOT deleted) AS rows_cleared,
    count(*) FILTER (NOT deleted) AS rows_after
FROM (
    SELECT unnest([
        'match_history', 'team_match_history', 'player_match_history',
        'known_players', 'known_teams', 'known_heroes'
    ]) AS table_name
)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
