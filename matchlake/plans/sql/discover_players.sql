SELECT * FROM {{sightings}} ANTI JOIN known_players USING (account_id)
