-- The elements of all well-formed hero lists, with each list's rank from either end.
SELECT fetch_id, list_position::INT AS list_position,
    element ->> '$.id' AS id_text,
    element ->> '$.localized_name' AS localized_name,
    element ->> '$.primary_attr' AS primary_attr,
    try_cast(regexp_extract(id_text, '^-?[0-9]+$') AS BIGINT) AS hero_id,
    dense_rank() OVER (ORDER BY batch_id, fetch_id) AS from_first,
    dense_rank() OVER (ORDER BY batch_id DESC, fetch_id DESC) AS from_latest,
    row_number() OVER (PARTITION BY fetch_id, hero_id ORDER BY list_position) AS copy
FROM (
    SELECT batch_id, fetch_id,
        unnest(elements) AS element, generate_subscripts(elements, 1) AS list_position
    FROM (
        SELECT DISTINCT batch_id, fetch_id,
            json_extract(try_cast(raw_json AS JSON), '$[*]') AS elements
        FROM hero_payloads
    )
)
