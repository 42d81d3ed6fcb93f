-- Consecutive polls of an event that lie more than six hours apart.
SELECT event_id, lag(fetched_at) OVER (PARTITION BY event_id ORDER BY fetched_at) AS gap_start,
       fetched_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours
FROM (SELECT DISTINCT event_id, fetched_at FROM odds_updates WHERE event_id IS NOT NULL)
QUALIFY gap_hours > 6
