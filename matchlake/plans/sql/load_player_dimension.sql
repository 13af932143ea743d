SELECT account_id, player_name, is_pro,
    make_timestamp(last_login * 1000000) AS last_login,
    make_timestamp(full_history_time * 1000000) AS full_history_time,
    country_code,
    make_timestamp(last_match_time * 1000000) AS last_match_time,
    profileurl,
    if(account_id IN (SELECT account_id FROM known_players), 'updated', 'inserted') AS action
FROM {{profiles}}
WHERE copy = 1
UNION ALL
SELECT *, 'kept' FROM known_players ANTI JOIN {{profiles}} USING (account_id)
