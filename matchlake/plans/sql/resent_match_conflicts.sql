WITH kept AS (
    SELECT * FROM match_history
    UNION ALL BY NAME SELECT * FROM {{landed_matches}} ANTI JOIN match_history USING (match_id)
)
SELECT *
FROM (
    SELECT sent.fetch_id,
        unnest(['start_time', 'duration', 'radiant_team_id', 'dire_team_id', 'radiant_win'])
            AS field,
        match_id,
        unnest([
            kept.start_time::VARCHAR, kept.duration::VARCHAR, kept.radiant_team_id::VARCHAR,
            kept.dire_team_id::VARCHAR, kept.radiant_win::VARCHAR
        ]) AS kept_value,
        unnest([
            sent.start_time::VARCHAR, sent.duration::VARCHAR, sent.radiant_team_id::VARCHAR,
            sent.dire_team_id::VARCHAR, sent.radiant_win::VARCHAR
        ]) AS sent_value
    FROM {{match_copies}} AS sent JOIN kept USING (match_id)
)
WHERE kept_value IS DISTINCT FROM sent_value
