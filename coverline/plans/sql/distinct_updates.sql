-- Each update that names an event, once, with NaN as null.
SELECT DISTINCT update_id, fetched_at, event_id, team_type, if(isnan(COLUMNS('odds_|_line')), NULL, COLUMNS('odds_|_line'))
FROM odds_updates
WHERE event_id IS NOT NULL
