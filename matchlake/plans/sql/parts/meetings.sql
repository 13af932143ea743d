-- The matches between two real teams.
SELECT match_id, start_time,
    least(radiant_team_id, dire_team_id) AS team_a,
    greatest(radiant_team_id, dire_team_id) AS team_b,
    CASE radiant_win WHEN true THEN radiant_team_id WHEN false THEN dire_team_id END AS victor
FROM match_history
WHERE radiant_team_id > 0 AND dire_team_id > 0 AND radiant_team_id <> dire_team_id
