SELECT fetch_id, list_position, id_text, localized_name, primary_attr
FROM {{hero_elements}}
WHERE from_first = 1
