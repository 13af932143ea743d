WITH RECURSIVE reached (account_id, distance, nearest_origin) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id FROM player_match_history WHERE team_id = 2163
    UNION
    SELECT mate, min(distance) + 1, min(nearest_origin)
    FROM reached JOIN {{teammates}} USING (account_id)
    WHERE mate NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY mate
)
SELECT account_id, distance, nearest_origin
FROM (SELECT DISTINCT account_id FROM player_match_history) LEFT JOIN reached USING (account_id)
