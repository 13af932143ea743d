WITH arrivals AS NOT MATERIALIZED (
    SELECT batch_id, start_time FROM {{landed_matches}} ANTI JOIN match_history USING (match_id)
),
marks AS (
    SELECT batch_id, ifnull(greatest(
        (SELECT max(start_time) FROM match_history),
        max(max(start_time))
            OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), 0) AS mark
    FROM arrivals
    GROUP BY batch_id
)
SELECT batch_id, mark, count(*) AS new_matches, count(*) - count(start_time) AS untimed,
    count(*) FILTER (start_time <= mark) AS late,
    max(mark - start_time) FILTER (start_time <= mark) AS max_seconds_behind
FROM arrivals JOIN marks USING (batch_id)
GROUP BY batch_id, mark
