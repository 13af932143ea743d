SELECT team_name, round(sum(duration) / (60 * count(duration)))::BIGINT AS avg_duration_minutes
FROM {{team_games}}
WHERE team_id = 2163
GROUP BY team_name
