-- The merged odds with the start and slugs of their merged events.
-- uses: merged_odds, ingest_book_events
SELECT o.*, start_date, away_team_slug, home_team_slug
FROM merged_odds o LEFT JOIN ingest_book_events USING (event_id)
