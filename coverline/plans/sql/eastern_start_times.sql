-- Stored start times in UTC and in true Eastern time.
SELECT event_id, start_date + INTERVAL 5 HOUR AS start_utc,
       timezone('America/New_York', timezone('UTC', start_utc)) AS start_eastern,
       start_date::DATE AS stored_day, start_eastern::DATE AS eastern_day,
       stored_day <> eastern_day AS day_differs,
       strftime(eastern_day - INTERVAL 8 MONTH, '%Y-') || strftime(eastern_day + INTERVAL 4 MONTH, '%y') AS season
FROM book_events
