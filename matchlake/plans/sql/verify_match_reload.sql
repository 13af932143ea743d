SELECT match_id,
    CASE
        WHEN is_landed AND was_stored THEN 'reloaded'
        WHEN is_landed AND coalesce(teams, players) IS NOT NULL THEN 'mended'
        WHEN is_landed THEN 'added'
        WHEN coalesce(teams, players) IS NULL THEN 'dropped'
        WHEN was_stored THEN 'new_orphan'
        ELSE 'old_orphan'
    END AS status,
    coalesce(teams, 0) AS team_rows, coalesce(players, 0) AS player_rows,
    is_landed IS NOT NULL AND teams IS NULL AS pending
FROM (SELECT match_id, true AS is_landed FROM {{landed_matches}})
FULL JOIN (SELECT match_id, true AS was_stored FROM match_history) USING (match_id)
FULL JOIN (SELECT match_id, count(*) AS teams FROM team_match_history GROUP BY 1) USING (match_id)
FULL JOIN (SELECT match_id, count(*) AS players FROM player_match_history GROUP BY 1)
    USING (match_id)
