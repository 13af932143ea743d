-- The stored player facts with their KDA in whole hundredths.
SELECT *, round(100 * (kills::BIGINT + assists) / if(deaths = 0, 1, deaths))::BIGINT AS cents
FROM player_match_history
