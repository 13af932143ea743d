-- Each distinct fetch with its key, and the reason why it is invalid if it is.
SELECT *,
    json_extract_string(doc, if(source = 'player', '$.profile.account_id', source || '_id'))
        AS key_text,
    try_cast(key_text AS BIGINT) AS key_id,
    CASE
        WHEN coalesce(raw_json, '') = '' THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        WHEN key_text IS NULL THEN 'no_key'
        WHEN has_bad_value THEN 'bad_value'
    END AS reason
FROM {{fetches}}
LEFT JOIN (SELECT DISTINCT source, fetch_id, true AS has_bad_value FROM {{bad_values}})
    USING (source, fetch_id)
