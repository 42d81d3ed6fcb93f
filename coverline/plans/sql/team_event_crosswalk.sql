-- The pairs of one team's events.
-- uses: event_crosswalk
SELECT event_id, game_id, game_date
FROM event_crosswalk JOIN book_events USING (event_id)
WHERE 'VEX' IN (home_team_slug, away_team_slug)
