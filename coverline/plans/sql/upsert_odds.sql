-- The odds table after all acceptable updates have been applied.
SELECT event_id, team_type,
       arg_max(if(isnan(COLUMNS('odds_|_line')), NULL, COLUMNS('odds_|_line')), (fetched_at, update_id))
FROM (
    SELECT *, TIMESTAMP '-infinity' AS fetched_at, 0 AS update_id FROM team_odds
    UNION ALL BY NAME
    SELECT * FROM odds_updates WHERE event_id IS NOT NULL AND length(team_type) <= 4
)
GROUP BY event_id, team_type
