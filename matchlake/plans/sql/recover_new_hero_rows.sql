SELECT match_id, account_id, hero_id, fresh.hero_id IS NOT NULL AS recovered,
    localized_name AS hero_name
FROM {{landed_player_rows}}
ANTI JOIN known_heroes USING (hero_id)
LEFT JOIN (SELECT * FROM {{hero_elements}} WHERE from_latest = 1 AND copy = 1) AS fresh
    USING (hero_id)
WHERE hero_id IS NOT NULL
