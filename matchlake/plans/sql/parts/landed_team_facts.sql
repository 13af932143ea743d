-- One row per landed match and distinct positive team id.
WITH sides AS (
    SELECT match_id, batch_id, side,
        if(side = 'radiant', radiant_team_id, dire_team_id) AS team_id,
        try_cast(json_extract_string(doc, side || '_score') AS INT) AS total_kills,
        try_cast(json_extract_string(doc, other || '_score') AS INT) AS total_deaths,
        try_cast(json_extract_string(doc, 'tower_status_' || side) AS INT) AS tower_kills,
        try_cast(json_extract_string(doc, 'barracks_status_' || side) AS INT) AS roshan_kills,
        radiant_win = (side = 'radiant') AS win_flag
    FROM (
        SELECT *, unnest(['radiant', 'dire']) AS side, unnest(['dire', 'radiant']) AS other
        FROM {{landed_matches}}
    )
    WHERE team_id > 0 AND (side = 'radiant' OR dire_team_id IS DISTINCT FROM radiant_team_id)
),
totals AS (
    SELECT match_id, if(player_slot < 128, 'radiant', 'dire') AS side,
        sum(assists) AS assists, sum(total_gold) AS gold, sum(total_xp) AS xp
    FROM {{entries}}
    WHERE player_slot IS NOT NULL
    GROUP BY ALL
)
SELECT match_id, team_id, total_kills, total_deaths,
    coalesce(assists, 0)::BIGINT AS total_assists,
    coalesce(gold, 0)::BIGINT AS gold_earned,
    floor(gold_earned * 0.85)::BIGINT AS gold_spent,
    coalesce(xp, 0)::BIGINT AS xp_earned,
    tower_kills, roshan_kills, win_flag, batch_id
FROM sides LEFT JOIN totals USING (match_id, side)
