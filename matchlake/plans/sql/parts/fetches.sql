-- Each distinct fetch; doc is null unless the body is one JSON object.
SELECT *, CASE WHEN json_type(try_cast(raw_json AS JSON)) = 'OBJECT' THEN raw_json END AS doc
FROM (
    SELECT DISTINCT 'match' AS source, * FROM match_payloads
    UNION ALL BY NAME SELECT DISTINCT 'team' AS source, * FROM team_payloads
    UNION ALL BY NAME SELECT DISTINCT 'player' AS source, * FROM player_payloads
)
