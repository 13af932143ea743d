-- Each identified account's earliest entry per landed match, with its side's team and result.
SELECT *,
    if(player_slot < 128, radiant_team_id, dire_team_id) AS team_id,
    if(player_slot < 128, radiant_win, NOT radiant_win) AS win_flag,
    round(100 * (kills::BIGINT + assists) / if(deaths = 0, 1, deaths)) / 100 AS kda
FROM {{entries}}
WHERE identified
QUALIFY row_number() OVER (PARTITION BY match_id, account_id ORDER BY list_position) = 1
