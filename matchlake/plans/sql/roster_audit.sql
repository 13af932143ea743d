SELECT match_id, count(list_position)::INT AS entries,
    count(*) FILTER (player_slot < 128)::INT AS radiant_entries,
    count(*) FILTER (player_slot >= 128)::INT AS dire_entries,
    count(DISTINCT hero_id)::INT AS heroes,
    count(*) FILTER (NOT identified)::INT AS anonymous_entries,
    count(DISTINCT account_id) FILTER (identified)::INT AS accounts
FROM {{landed_matches}} LEFT JOIN {{entries}} USING (match_id)
GROUP BY match_id
HAVING (entries, heroes, radiant_entries, dire_entries, accounts + anonymous_entries)
    <> (10, 10, 5, 5, 10)
