-- Open, high, low and close of each event's home spread per hour.
-- uses: distinct_updates
SELECT event_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS quotes,
       first(spread_line ORDER BY fetched_at, update_id) AS open_line,
       max(spread_line) AS high_line, min(spread_line) AS low_line,
       last(spread_line ORDER BY fetched_at, update_id) AS close_line
FROM distinct_updates
WHERE team_type = 'Home' AND isfinite(spread_line)
GROUP BY ALL
