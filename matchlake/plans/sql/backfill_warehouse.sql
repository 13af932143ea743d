WITH listed AS NOT MATERIALIZED (
    SELECT DISTINCT team_id, match_id
    FROM {{listing_entries}} ANTI JOIN match_history USING (match_id)
    WHERE match_id IS NOT NULL AND start_time IS NOT NULL
),
loaded AS (
    SELECT match_id, start_time, radiant_team_id, dire_team_id, true AS is_loaded
    FROM {{landed_matches}} SEMI JOIN listed USING (match_id)
),
matches AS NOT MATERIALIZED (SELECT * FROM match_history UNION ALL BY NAME SELECT * FROM loaded),
states AS (
    SELECT team_id, count(is_loaded) AS loaded_matches, count(match_id) AS stored_matches,
        coalesce(max(start_time), 0) AS high_water_mark,
        if(stored_matches = 0, 'initial', 'incremental') AS load_mode
    FROM (SELECT DISTINCT team_id FROM listing_payloads)
    LEFT JOIN matches ON team_id IN (radiant_team_id, dire_team_id)
    GROUP BY team_id
),
statuses AS (
    SELECT team_id, count(matches.match_id) AS existing,
        count(*) FILTER (matches.match_id IS NULL AND listing.start_time > high_water_mark) AS new,
        count(*) - existing - new AS too_old
    FROM {{current_listings}} AS listing
    JOIN states USING (team_id)
    LEFT JOIN matches USING (match_id)
    GROUP BY team_id
),
gaps AS (SELECT team_id, count(*) AS gaps FROM listed ANTI JOIN loaded USING (match_id) GROUP BY 1),
new_facts AS NOT MATERIALIZED (
    SELECT match_id, account_id, team_id, hero_id
    FROM {{landed_player_facts}} SEMI JOIN loaded USING (match_id)
),
named_accounts AS (
    SELECT account_id FROM known_players WHERE player_name IS NOT NULL
    UNION SELECT account_id
    FROM {{entries}} SEMI JOIN loaded USING (match_id) ANTI JOIN known_players USING (account_id)
    WHERE identified
),
named_teams AS (
    SELECT team_id FROM known_teams WHERE team_name IS NOT NULL
    UNION SELECT team_id FROM states ANTI JOIN known_teams USING (team_id) WHERE loaded_matches > 0
),
published AS (
    SELECT team_id, count(*) AS published,
        count(*) FILTER (
            account_id IN (FROM named_accounts) AND team_id IN (FROM named_teams)
            AND hero_id IN (SELECT hero_id FROM known_heroes WHERE hero_name IS NOT NULL)
        ) AS named
    FROM (
        SELECT * FROM new_facts
        UNION ALL BY NAME
        SELECT * FROM player_match_history ANTI JOIN new_facts USING (match_id, account_id)
    )
    GROUP BY team_id
)
SELECT states.*, coalesce(existing, 0) AS listed_existing, coalesce(new, 0) AS listed_new,
    coalesce(too_old, 0) AS listed_too_old, coalesce(gaps, 0) AS open_gaps,
    coalesce(published, 0) AS published_rows, coalesce(named, 0) AS named_rows
FROM states
LEFT JOIN statuses USING (team_id)
LEFT JOIN gaps USING (team_id)
LEFT JOIN published USING (team_id)
