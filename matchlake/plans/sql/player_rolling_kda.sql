SELECT account_id, match_id, cents / 100 AS kda,
    round(sum(cents) OVER recent / count(*) OVER recent) / 100 AS rolling_kda,
    ifnull(cents > max(cents) OVER previous, true) AS personal_best
FROM {{rated_facts}}
WHERE cents IS NOT NULL AND start_time IS NOT NULL
WINDOW
    career AS (PARTITION BY account_id ORDER BY start_time, match_id),
    recent AS (career ROWS 9 PRECEDING),
    previous AS (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
