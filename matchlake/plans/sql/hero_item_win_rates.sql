SELECT hero_id, item_code, count(*) AS holders, round(10000 * holders / games) / 100 AS hold_rate,
    round(10000 * count(*) FILTER (win_flag) / holders) / 100 AS win_rate
FROM {{held_items}}
GROUP BY hero_id, item_code, games
HAVING holders >= 5
