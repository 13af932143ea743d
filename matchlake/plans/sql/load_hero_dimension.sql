SELECT *, if(hero_id IN (SELECT hero_id FROM known_heroes), 'updated', 'inserted') AS action
FROM {{listed_heroes}}
UNION ALL
SELECT *, 'kept' FROM known_heroes ANTI JOIN {{listed_heroes}} USING (hero_id)
