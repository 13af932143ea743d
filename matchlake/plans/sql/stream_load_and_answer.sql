WITH games AS NOT MATERIALIZED (
    SELECT team_id, coalesce(name, 'Team ' || team_id) AS name, win_flag, start_time, duration
    FROM (SELECT match_id, team_id, win_flag FROM {{landed_team_facts}})
    JOIN (SELECT match_id, start_time, duration FROM {{landed_matches}}) USING (match_id)
    LEFT JOIN {{team_documents}} USING (team_id)
),
facts AS NOT MATERIALIZED (
    SELECT team_id, account_id, win_flag, round(100 * kda) AS cents, heroes.hero_id, hero_name
    FROM {{landed_player_rows}} AS entries LEFT JOIN {{listed_heroes}} AS heroes USING (hero_id)
    WHERE team_id IS NOT NULL AND (entries.hero_id IS NULL OR heroes.hero_id IS NOT NULL)
),
answers AS (
    SELECT team_id, 'team_win_rate' AS question, name,
        round(10000 * count(*) FILTER (win_flag) / count(*)) / 100 AS value, count(*) AS matches
    FROM games WHERE start_time >= 1735689600 - 10 * 604800 GROUP BY team_id, name
    UNION ALL
    SELECT team_id, 'avg_match_duration', name, round(sum(duration) / (60 * count(duration))), NULL
    FROM games GROUP BY team_id, name
    UNION ALL
    SELECT team_id, 'top_players_by_kda', coalesce(personaname, 'Unknown Player'),
        round(sum(cents) / count(cents)) / 100, NULL
    FROM facts JOIN {{sightings}} USING (account_id) GROUP BY 1, 3
    UNION ALL
    SELECT team_id, 'hero_win_rates', hero_name,
        round(10000 * count(*) FILTER (win_flag) / count(*)) / 100, count(*)
    FROM facts WHERE hero_id IS NOT NULL GROUP BY team_id, hero_name HAVING count(*) >= 5
)
SELECT team_id, question,
    row_number() OVER (
        PARTITION BY team_id, question ORDER BY value DESC NULLS FIRST, name NULLS LAST
    )::INT AS place,
    name, value, matches
FROM answers
QUALIFY place <= 3 OR question <> 'top_players_by_kda'
