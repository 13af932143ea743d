-- Each identified account's first sighting in the landed matches.
SELECT account_id, match_id,
    if(json_exists(entry, '$.personaname'), entry ->> 'personaname', 'Unknown') AS personaname,
    if(json_exists(entry, '$.name'), entry ->> 'name', personaname) AS name
FROM {{entries}}
WHERE identified
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY batch_id, start_time DESC NULLS LAST, match_id, list_position
) = 1
