SELECT match_id, start_time, duration, game_mode, radiant_team_id, dire_team_id, first_blood_time,
    len(teamfights)::INT AS team_fights, radiant_win, version, patch
FROM {{landed_matches}}
