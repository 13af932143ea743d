SELECT source, fetch_id, field, count(*) AS occurrences FROM {{bad_values}} GROUP BY ALL
