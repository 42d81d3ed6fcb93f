-- The upcoming games of each snapshot.
-- uses: listed_events
SELECT * EXCLUDE (game_state, upcoming), 'HOOP' AS league_slug FROM listed_events WHERE upcoming
