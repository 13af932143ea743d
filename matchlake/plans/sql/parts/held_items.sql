-- Each distinct item of each player fact, with the number of all games on the hero.
SELECT DISTINCT *
FROM (
    SELECT match_id, account_id, hero_id, win_flag, games,
        unnest([item_0, item_1, item_2, item_3, item_4, item_5]) AS item_code
    FROM (SELECT *, count(*) OVER (PARTITION BY hero_id) AS games FROM player_match_history)
)
WHERE hero_id > 0 AND item_code > 0
