WITH new_matches AS NOT MATERIALIZED (
    SELECT * FROM {{landed_matches}} ANTI JOIN match_history USING (match_id)
),
new_players AS NOT MATERIALIZED (
    SELECT match_id, account_id, team_id
    FROM {{landed_player_facts}} ANTI JOIN match_history USING (match_id)
),
accounts AS (
    SELECT account_id FROM known_players
    UNION SELECT account_id FROM {{entries}} ANTI JOIN match_history USING (match_id)
    WHERE identified
),
teams AS (
    SELECT team_id, team_name FROM known_teams
    UNION ALL
    SELECT team_id, coalesce(name, 'Team ' || team_id)
    FROM (SELECT DISTINCT unnest([radiant_team_id, dire_team_id]) AS team_id FROM new_matches)
    ANTI JOIN known_teams USING (team_id)
    LEFT JOIN {{team_documents}} USING (team_id)
    WHERE team_id IS NOT NULL
),
results AS (
    SELECT team_id, count(*) AS total_matches, count(*) FILTER (win_flag) AS win_count,
        round(round(100 * sum(gold_earned) / count(gold_earned)) / 100)::BIGINT AS avg_match_gold
    FROM (
        SELECT team_id, win_flag, gold_earned FROM team_match_history
        UNION ALL
        SELECT team_id, win_flag, gold_earned FROM {{landed_team_facts}}
        ANTI JOIN match_history USING (match_id)
        ANTI JOIN team_match_history USING (match_id)
    )
    GROUP BY team_id
),
players AS (
    SELECT team_id, count(*) AS player_rows, count(DISTINCT accounts.account_id) AS known_accounts
    FROM (
        SELECT * FROM new_players
        UNION ALL
        SELECT match_id, account_id, team_id
        FROM player_match_history ANTI JOIN new_players USING (match_id, account_id)
    )
    LEFT JOIN accounts USING (account_id)
    GROUP BY team_id
),
latest AS (
    SELECT team_id, max(start_time) AS last_start_time
    FROM (
        SELECT start_time, unnest([radiant_team_id, dire_team_id]) AS team_id
        FROM (SELECT * FROM match_history UNION ALL BY NAME SELECT * FROM new_matches)
    )
    GROUP BY team_id
)
SELECT team_id, team_name, total_matches, win_count, avg_match_gold,
    coalesce(player_rows, 0) AS player_rows, coalesce(known_accounts, 0) AS known_accounts,
    last_start_time
FROM teams
LEFT JOIN results USING (team_id)
LEFT JOIN players USING (team_id)
LEFT JOIN latest USING (team_id)
