-- How each hero role fares per team region and game patch, and how many professionals play it.
SELECT
    teams.region,
    matches.patch,
    heroes.hero_main_role,
    count(*) AS picks,
    count(*) FILTER (WHERE sides.win_flag) AS wins,
    count(*) FILTER (WHERE players.is_pro) AS pro_picks,
    max(facts.kda) AS best_kda
FROM fact_player_match_stats AS facts
JOIN fact_matches AS matches ON matches.match_id = facts.match_id
JOIN fact_team_match_stats AS sides
    ON sides.match_id = facts.match_id AND sides.team_id = facts.team_id
JOIN dim_heroes AS heroes ON heroes.hero_id = facts.hero_id
JOIN dim_teams AS teams ON teams.team_id = facts.team_id
LEFT JOIN dim_players AS players ON players.account_id = facts.account_id
GROUP BY teams.region, matches.patch, heroes.hero_main_role;
