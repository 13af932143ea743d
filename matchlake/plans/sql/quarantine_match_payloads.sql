SELECT fetch_id, batch_id, team_id, reason
FROM {{verdicts}}
WHERE source = 'match' AND reason IS NOT NULL
