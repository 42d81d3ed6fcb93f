-- The odds table after all snapshots have been merged.
-- uses: odds_wide
SELECT event_id, team_type,
       arg_max(if(isnan(COLUMNS('odds_|_line')), NULL, COLUMNS('odds_|_line')), (fetched_at, payload_id))
FROM (
    SELECT *, TIMESTAMP '-infinity' AS fetched_at, 0 AS payload_id FROM team_odds
    UNION ALL BY NAME
    SELECT * FROM odds_wide
)
GROUP BY event_id, team_type
