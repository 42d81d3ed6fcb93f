-- Home spreads that differ from the quote before by two points or more.
-- uses: distinct_updates
SELECT update_id, event_id, fetched_at,
       lag(spread_line) OVER (PARTITION BY event_id ORDER BY fetched_at, update_id) AS old_line,
       spread_line AS new_line
FROM distinct_updates
WHERE team_type = 'Home' AND isfinite(spread_line)
QUALIFY abs(new_line - old_line) >= 2
