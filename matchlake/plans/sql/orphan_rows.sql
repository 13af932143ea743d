SELECT child_table, child_column, missing_id, count(*) AS child_rows
FROM (
    UNPIVOT (
        SELECT 'player_match_history' AS child_table, match_id, account_id, hero_id, team_id
        FROM player_match_history
        UNION ALL SELECT 'team_match_history', match_id, NULL, NULL, team_id FROM team_match_history
    ) ON match_id, account_id, hero_id, team_id INTO NAME child_column VALUE missing_id
)
ANTI JOIN (
    SELECT 'match_id' AS child_column, match_id AS missing_id FROM match_history
    UNION ALL SELECT 'account_id', account_id FROM known_players
    UNION ALL SELECT 'hero_id', hero_id FROM known_heroes
    UNION ALL SELECT 'team_id', team_id FROM known_teams
) USING (child_column, missing_id)
GROUP BY ALL
