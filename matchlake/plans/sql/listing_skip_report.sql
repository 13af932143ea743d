SELECT team_id, match_id, list_position, start_time, status,
    strftime(make_timestamp(start_time * 1000000), '%Y-%m-%d %H:%M:%S') AS start_text
FROM {{listing_statuses}}
