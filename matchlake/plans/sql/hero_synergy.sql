WITH sides AS NOT MATERIALIZED (
    SELECT *, avg(win_flag::INT) OVER (PARTITION BY hero_id) AS own_share FROM {{drafted}}
)
SELECT a.hero_id AS hero_a, b.hero_id AS hero_b, count(*) AS games,
    count(*) FILTER (win_flag) AS wins, round(10000 * wins / games) / 100 AS win_rate,
    wins / games / nullif(max(a.own_share + b.own_share) / 2, 0) AS lift
FROM sides AS a JOIN sides AS b USING (match_id, win_flag)
WHERE a.hero_id < b.hero_id
GROUP BY hero_a, hero_b
HAVING games >= 5
