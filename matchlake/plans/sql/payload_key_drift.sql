WITH objects AS (
    SELECT batch_id, level, body, count(*) OVER (PARTITION BY batch_id, level) AS total
    FROM (
        SELECT source, batch_id, 'match' AS level, doc::JSON AS body FROM {{fetches}}
        UNION ALL
        SELECT source, batch_id, 'player', unnest(json_extract(doc, '$.players[*]'))
        FROM {{fetches}}
    )
    WHERE source = 'match' AND json_type(body) = 'OBJECT'
)
SELECT batch_id, level, key_name, count(*) AS present,
    count(*) FILTER (value_type = 'NULL') AS null_values, total - present AS missing
FROM (
    SELECT batch_id, level, total,
        unnest(json_keys(body)) AS key_name, unnest(json_type(body, '$.*')) AS value_type
    FROM objects
)
GROUP BY batch_id, level, key_name, total
