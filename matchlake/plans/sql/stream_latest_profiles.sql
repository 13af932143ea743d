SELECT account_id, fetch_id, player_name, country_code, is_pro,
    count(*) OVER (PARTITION BY account_id) AS fetches
FROM {{profiles}}
QUALIFY copy = fetches
