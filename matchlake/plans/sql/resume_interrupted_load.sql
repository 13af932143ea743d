SELECT batch_id,
    count(*) FILTER (kind = 'rejected') AS rejected_payloads,
    count(*) FILTER (kind = 'match') AS staged_matches,
    count(*) FILTER (kind = 'match') AS match_facts,
    count(*) FILTER (kind = 'team') AS team_facts,
    count(*) FILTER (kind = 'player') AS player_facts
FROM (
    SELECT batch_id, if(reason IS NULL, 'valid', 'rejected') AS kind
    FROM {{verdicts}} WHERE source = 'match'
    UNION ALL SELECT batch_id, 'match' FROM {{landed_matches}}
    UNION ALL SELECT batch_id, 'team' FROM {{landed_team_facts}}
    UNION ALL SELECT batch_id, 'player' FROM {{landed_player_facts}}
)
GROUP BY batch_id
