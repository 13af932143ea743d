-- The elements of all well-formed listings; age 1 is a team's latest listing.
SELECT team_id, fetched_at, age, list_position::INT AS list_position,
    try_cast(regexp_extract(element ->> '$.match_id', '^-?[0-9]+$') AS BIGINT) AS match_id,
    try_cast(regexp_extract(element ->> '$.start_time', '^-?[0-9]+$') AS BIGINT) AS seconds,
    if(seconds BETWEEN 0 AND 253402300799, seconds, NULL) AS start_time
FROM (
    SELECT team_id, fetched_at, age,
        unnest(elements) AS element, generate_subscripts(elements, 1) AS list_position
    FROM (
        SELECT team_id, fetched_at, json_extract(raw_json, '$[*]') AS elements,
            row_number() OVER (PARTITION BY team_id ORDER BY batch_id DESC, fetch_id DESC) AS age
        FROM listing_payloads
        WHERE json_type(try_cast(raw_json AS JSON)) = 'ARRAY'
    )
)
