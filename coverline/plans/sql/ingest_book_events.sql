-- The events table after the valid events of snapshots with offers have been merged.
-- uses: translated_events, snapshots
WITH latest AS (
    SELECT * EXCLUDE (payload_id, event_pos, fetched_at)
    FROM translated_events
    WHERE payload_id IN (SELECT payload_id FROM snapshots WHERE len(offer_groups) > 0)
      AND event_id IS NOT NULL AND start_date IS NOT NULL
      AND length(away_team_slug) <= 3 AND length(home_team_slug) <= 3
      AND length(away_team_name) <= 30 AND length(home_team_name) <= 30
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, payload_id DESC, event_pos DESC) = 1
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM book_events ANTI JOIN latest USING (event_id)
