-- The heroes of the first usable list.
SELECT hero_id, localized_name AS hero_name, primary_attr AS hero_main_role
FROM {{hero_elements}}
WHERE from_first = 1 AND copy = 1 AND hero_id IS NOT NULL
