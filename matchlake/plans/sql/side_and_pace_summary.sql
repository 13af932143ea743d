SELECT ['patch_mode', 'patch', 'mode', 'all'][grouping(patch, game_mode) + 1] AS level,
    patch, game_mode, count(*) AS matches,
    round(10000 * count(*) FILTER (radiant_win) / matches) / 100 AS radiant_win_rate,
    round(100 * sum(duration) / count(duration)) / 100 AS avg_duration,
    round(100 * sum(first_blood_time) / count(first_blood_time)) / 100 AS avg_first_blood_time,
    round(100 * sum(team_fights) / count(team_fights)) / 100 AS avg_team_fights
FROM match_history
GROUP BY CUBE (patch, game_mode)
HAVING matches > 0
