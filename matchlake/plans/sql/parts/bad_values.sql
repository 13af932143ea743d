-- One row per value that doesn't fit its type.
WITH holders AS (
    SELECT source, fetch_id, unnest(list_concat(
        [{'holder': '', 'body': doc::JSON}],
        CASE
            WHEN source = 'player' AND json_type(doc, '$.profile') = 'OBJECT'
                THEN [{'holder': 'profile.', 'body': json_extract(doc, '$.profile')}]
            WHEN list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.players[*]'))
                THEN [{'holder': 'players.', 'body': p} FOR p IN json_extract(doc, '$.players[*]')]
        END
    ), max_depth := 2)
    FROM {{fetches}}
),
leaves AS (
    SELECT source, fetch_id, holder || name AS field, kind,
        json_extract(body, name) AS value, json_extract_string(body, name) AS text
    FROM holders JOIN {{field_types}} USING (source, holder)
)
SELECT source, fetch_id, field
FROM leaves
WHERE text IS NOT NULL AND CASE kind
    WHEN 'boolean' THEN text IN ('true', 'false')
    WHEN 'country' THEN length(text) <= 2
    WHEN 'object' THEN json_type(value) = 'OBJECT'
    WHEN 'array' THEN json_type(value) = 'ARRAY'
    WHEN 'objects' THEN json_type(value) = 'ARRAY'
        AND list_has_all(['OBJECT', 'NULL'], json_type(value, '$[*]'))
    ELSE regexp_full_match(text, '-?[0-9]+') AND CASE kind
        WHEN 'int' THEN try_cast(text AS INT) IS NOT NULL
        WHEN 'bigint' THEN try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'epoch' THEN try_cast(text AS BIGINT) BETWEEN 0 AND 253402300799
    END
END IS NOT TRUE
