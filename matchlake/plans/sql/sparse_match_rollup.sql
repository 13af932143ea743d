SELECT match_id, unnest(['radiant', 'dire']) AS side,
    unnest([radiant_team_id, dire_team_id]) AS team_id, totals.* EXCLUDE (match_id),
    unnest([radiant_win, NOT radiant_win]) AS win_flag
FROM match_history
JOIN (
    SELECT match_id, sum(kills)::BIGINT AS total_kills, sum(deaths)::BIGINT AS total_deaths,
        sum(assists)::BIGINT AS total_assists, sum(total_gold)::BIGINT AS gold_earned,
        0::BIGINT AS gold_spent, sum(total_xp)::BIGINT AS xp_earned,
        sum(tower_kills)::BIGINT AS tower_kills, 0::BIGINT AS roshan_kills
    FROM player_match_history
    GROUP BY match_id
    HAVING count(*) <= 5
) AS totals USING (match_id)
