SELECT match_id, team_id, count(account_id) AS player_rows,
    (ifnull(gold_earned, 0) - ifnull(sum(total_gold), 0))::BIGINT AS gold_gap,
    (ifnull(xp_earned, 0) - ifnull(sum(total_xp), 0))::BIGINT AS xp_gap,
    (ifnull(total_assists, 0) - ifnull(sum(assists), 0))::BIGINT AS assists_gap,
    CASE
        WHEN player_rows = 0 THEN 'no_players'
        WHEN gold_gap < 0 OR xp_gap < 0 OR assists_gap < 0 THEN 'excess'
        ELSE 'short'
    END AS status
FROM team_match_history LEFT JOIN player_match_history USING (match_id, team_id)
GROUP BY match_id, team_id, gold_earned, xp_earned, total_assists
HAVING gold_gap <> 0 OR xp_gap <> 0 OR assists_gap <> 0
