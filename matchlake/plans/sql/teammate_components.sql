WITH RECURSIVE scenes (account_id, scene_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, account_id FROM player_match_history
    UNION
    SELECT mate, min(offers.scene_id)
    FROM scenes AS offers
    JOIN {{teammates}} USING (account_id)
    JOIN recurring.scenes AS held ON held.account_id = mate
    WHERE offers.scene_id < held.scene_id
    GROUP BY mate
)
SELECT account_id, scene_id, count(*) OVER (PARTITION BY scene_id) AS scene_size FROM scenes
