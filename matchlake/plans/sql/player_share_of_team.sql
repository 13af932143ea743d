SELECT team_id, account_id, count(*) AS matches,
    sum(kills::BIGINT + assists) FILTER (total_kills IS NOT NULL)
        / nullif(sum(total_kills) FILTER (kills IS NOT NULL AND assists IS NOT NULL), 0)
        AS kill_participation,
    sum(total_gold) FILTER (gold_earned IS NOT NULL)
        / nullif(sum(gold_earned) FILTER (total_gold IS NOT NULL), 0) AS gold_share
FROM player_match_history JOIN team_match_history USING (match_id, team_id)
GROUP BY team_id, account_id
