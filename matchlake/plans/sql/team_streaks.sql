WITH games AS (
    SELECT team_id, win_flag,
        row_number() OVER (PARTITION BY team_id ORDER BY start_time, match_id) AS game,
        row_number() OVER (PARTITION BY team_id, win_flag ORDER BY start_time, match_id) AS alike
    FROM team_match_history JOIN match_history USING (match_id)
    WHERE win_flag IS NOT NULL AND start_time IS NOT NULL
),
streaks AS (
    SELECT team_id, win_flag, count(*) AS length, max(game) AS last_game
    FROM games
    GROUP BY team_id, win_flag, game - alike
)
SELECT team_id, max(last_game) AS decided_matches,
    max(if(win_flag, length, 0)) AS longest_wins, max(if(win_flag, 0, length)) AS longest_losses,
    arg_max(if(win_flag, length, -length), last_game) AS current_streak
FROM streaks
GROUP BY team_id
