SELECT team_id, team_name, region, total_matches, win_count, loss_count,
    round(gold / 100)::BIGINT AS avg_match_gold,
    round(xp / 100)::BIGINT AS avg_match_xp,
    round(kills / 100)::BIGINT AS avg_match_kills,
    round(deaths / 100)::BIGINT AS avg_match_deaths,
    if(deaths = 0, kills / 100, (kills + assists) / deaths) AS avg_match_kda
FROM known_teams
LEFT JOIN (
    -- Means in whole hundredths.
    SELECT team_id, count(*) AS total_matches,
        count(*) FILTER (win_flag) AS win_count,
        count(*) FILTER (NOT win_flag) AS loss_count,
        round(100 * sum(gold_earned) / count(gold_earned)) AS gold,
        round(100 * sum(xp_earned) / count(xp_earned)) AS xp,
        round(100 * sum(total_kills) / count(total_kills)) AS kills,
        round(100 * sum(total_deaths) / count(total_deaths)) AS deaths,
        round(100 * sum(total_assists) / count(total_assists)) AS assists
    FROM team_match_history
    GROUP BY team_id
) USING (team_id)
