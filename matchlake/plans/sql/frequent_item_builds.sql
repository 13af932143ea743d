WITH RECURSIVE builds AS (
    SELECT *, item_code::VARCHAR AS build, 1 AS build_size FROM {{held_items}}
    UNION ALL
    SELECT added.*, build || ',' || added.item_code, build_size + 1
    FROM builds JOIN {{held_items}} AS added
        ON (added.match_id, added.account_id) = (builds.match_id, builds.account_id)
    WHERE added.item_code > builds.item_code
)
SELECT hero_id, build, build_size, count(*) AS holders, count(*) FILTER (win_flag) AS wins
FROM builds
WHERE build_size >= 2
GROUP BY hero_id, build, build_size, games
HAVING holders >= 5 AND holders * 20 >= games
