SELECT account_id, hero_id, count(*) AS picks, sum(count(*)) OVER ()::BIGINT AS total_picks
FROM player_match_history
WHERE hero_id > 0
GROUP BY account_id, hero_id
QUALIFY picks * 1000 >= total_picks
