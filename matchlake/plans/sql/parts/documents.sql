-- The valid fetches; copy 1 is the first of its key.
SELECT *, row_number() OVER (PARTITION BY source, key_id ORDER BY batch_id, fetch_id) AS copy
FROM {{verdicts}}
WHERE reason IS NULL
