SELECT team_id, count(*) AS matches, count(*) FILTER (is_new) AS new_matches,
    count(*) FILTER (win_flag) AS wins, count(*) FILTER (NOT win_flag) AS losses,
    round(10000 * wins / matches) / 100 AS win_rate
FROM (
    SELECT team_id, win_flag, false AS is_new FROM team_match_history
    UNION ALL
    SELECT team_id, win_flag, true
    FROM {{landed_team_facts}} ANTI JOIN team_match_history USING (match_id)
)
GROUP BY team_id
