SELECT match_id, account_id, if(hero_cleared, NULL, hero_id) AS hero_id,
    if(team_cleared, NULL, team_id) AS team_id,
    hero_cleared IS TRUE AS hero_cleared, team_cleared IS TRUE AS team_cleared
FROM (
    SELECT *,
        hero_id IN (SELECT hero_id FROM known_heroes SEMI JOIN delete_requests USING (hero_id))
            AS hero_cleared,
        team_id IN (SELECT team_id FROM known_teams SEMI JOIN delete_requests USING (team_id))
            AS team_cleared
    FROM player_match_history
) AS facts
WHERE facts.hero_cleared OR facts.team_cleared
