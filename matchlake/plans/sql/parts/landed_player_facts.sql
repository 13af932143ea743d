-- The landed player rows whose hero is stored or null.
SELECT * FROM {{landed_player_rows}}
WHERE hero_id IS NULL OR hero_id IN (SELECT hero_id FROM known_heroes)
