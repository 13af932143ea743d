SELECT match_id, listed_at, landed_at,
    CASE
        WHEN landed_at IS NULL THEN 'missing'
        WHEN landed_at > listed_at + INTERVAL 24 HOURS THEN 'late'
        ELSE 'on_time'
    END AS status
FROM (SELECT match_id, min(fetched_at) AS listed_at FROM {{listing_entries}} GROUP BY ALL)
ANTI JOIN match_history USING (match_id)
LEFT JOIN (SELECT match_id, min(fetched_at) AS landed_at FROM {{match_copies}} GROUP BY ALL)
    USING (match_id)
WHERE match_id IS NOT NULL
