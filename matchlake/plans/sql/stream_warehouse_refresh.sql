SELECT match_id, batch_id, start_time, duration, radiant_win, ifnull(team_rows, 0) AS team_rows,
    ifnull(player_rows, 0) AS player_rows, ifnull(player_gold, 0)::BIGINT AS player_gold
FROM {{landed_matches}}
ANTI JOIN match_history USING (match_id)
LEFT JOIN (SELECT match_id, count(*) AS team_rows FROM {{landed_team_facts}} GROUP BY ALL)
    USING (match_id)
LEFT JOIN (
    SELECT match_id, count(*) AS player_rows, sum(total_gold) AS player_gold
    FROM {{landed_player_facts}}
    GROUP BY ALL
) USING (match_id)
