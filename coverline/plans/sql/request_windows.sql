-- The days and season that each league request covered.
SELECT DISTINCT payload_id, feed, run_date,
       coalesce(date_from, default_day) AS window_from, coalesce(date_to, default_day) AS window_to,
       greatest(window_to - window_from + 1, 0)::INT AS window_days,
       strftime(window_to - INTERVAL 8 MONTH, '%Y-') || strftime(window_to + INTERVAL 4 MONTH, '%y') AS season
FROM (
    SELECT *, (fetched_at - INTERVAL 5 HOUR)::DATE AS run_date,
           run_date - if(feed = 'scoreboard', 0, 1) AS default_day
    FROM stats_payloads
)
