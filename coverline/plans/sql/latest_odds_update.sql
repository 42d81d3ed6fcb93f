-- The last whole update of each event and side.
-- uses: distinct_updates
SELECT event_id, team_type, * EXCLUDE (event_id, team_type), count(*) OVER side AS versions
FROM distinct_updates
WHERE team_type IS NOT NULL
WINDOW side AS (PARTITION BY event_id, team_type)
QUALIFY row_number() OVER (side ORDER BY fetched_at DESC, update_id DESC) = 1
