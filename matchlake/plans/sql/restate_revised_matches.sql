-- With the order of arrival reversed, each match's first payload is its latest.
WITH match_payloads AS NOT MATERIALIZED (
    SELECT * REPLACE (-batch_id AS batch_id, -fetch_id AS fetch_id) FROM main.match_payloads
),
restated AS (
    SELECT match_id, duration, radiant_team_id, dire_team_id, true AS is_restated
    FROM {{landed_matches}} SEMI JOIN match_history USING (match_id)
),
teams AS (
    SELECT team_id, team_name FROM known_teams
    UNION ALL
    SELECT team_id, coalesce(name, 'Team ' || team_id)
    FROM (SELECT DISTINCT unnest([radiant_team_id, dire_team_id]) AS team_id FROM restated)
    ANTI JOIN known_teams USING (team_id)
    LEFT JOIN {{team_documents}} USING (team_id)
    WHERE team_id IS NOT NULL
),
results AS (
    SELECT team_id, count(*) AS total_matches, count(*) FILTER (win_flag) AS win_count,
        count(*) FILTER (NOT win_flag) AS loss_count,
        round(round(100 * sum(gold_earned) / count(gold_earned)) / 100)::BIGINT AS avg_match_gold
    FROM (
        SELECT team_id, win_flag, gold_earned
        FROM team_match_history ANTI JOIN restated USING (match_id)
        UNION ALL
        SELECT team_id, win_flag, gold_earned
        FROM {{landed_team_facts}} SEMI JOIN restated USING (match_id)
    )
    GROUP BY team_id
),
players AS (
    SELECT team_id, count(*) AS facts, sum(total_gold) AS gold
    FROM (
        SELECT team_id, total_gold FROM player_match_history ANTI JOIN restated USING (match_id)
        UNION ALL
        SELECT team_id, total_gold FROM {{landed_player_facts}} SEMI JOIN restated USING (match_id)
    )
    GROUP BY team_id
),
played AS (
    SELECT team_id, count(is_restated) AS corrections, sum(duration) AS seconds
    FROM (
        SELECT *, unnest(list_distinct([radiant_team_id, dire_team_id])) AS team_id
        FROM (
            SELECT * FROM match_history ANTI JOIN restated USING (match_id)
            UNION ALL BY NAME SELECT * FROM restated
        )
    )
    GROUP BY team_id
)
SELECT team_id, team_name, total_matches, win_count, loss_count, avg_match_gold,
    coalesce(facts, 0) AS player_rows, coalesce(gold, 0)::BIGINT AS player_gold,
    coalesce(corrections, 0) AS restated_matches, coalesce(seconds, 0)::BIGINT AS seconds_played
FROM teams
LEFT JOIN results USING (team_id)
LEFT JOIN players USING (team_id)
LEFT JOIN played USING (team_id)
