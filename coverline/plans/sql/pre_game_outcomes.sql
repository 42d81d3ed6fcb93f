-- The outcomes of games that their own snapshot lists as upcoming, with the last listed names.
-- uses: odds_long, sportsbook_events
SELECT o.*, fetched_at, away_team_name, home_team_name
FROM odds_long o
JOIN (
    SELECT * FROM sportsbook_events
    QUALIFY row_number() OVER (PARTITION BY payload_id, event_id ORDER BY event_pos DESC) = 1
) USING (payload_id, event_id)
