SELECT kind, key_id, second_id, count(*) AS copies
FROM (
    SELECT source AS kind, key_id, NULL::BIGINT AS second_id FROM {{documents}}
    WHERE source <> 'player' OR (key_id > 0 AND key_id <> 4294967295)
    UNION ALL
    SELECT 'match_team', match_id, unnest([radiant_team_id, dire_team_id]) FROM {{landed_matches}}
    WHERE radiant_team_id > 0
    UNION ALL
    SELECT 'match_player', match_id, account_id FROM {{entries}} WHERE identified
)
GROUP BY kind, key_id, second_id
HAVING copies > 1
