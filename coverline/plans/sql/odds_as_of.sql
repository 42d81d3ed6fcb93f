-- Each side's odds 24, 6 and 1 hours before the start.
-- uses: distinct_updates
WITH asked AS (
    SELECT *, start_date + to_hours(5 - hours_before) AS cutoff
    FROM (SELECT *, unnest([24, 6, 1]) AS hours_before
          FROM (SELECT event_id, start_date, unnest(['Home', 'Away']) AS team_type FROM book_events))
)
SELECT a.event_id, a.team_type, hours_before, cutoff, max(fetched_at) AS last_fetched_at,
       arg_max(COLUMNS('odds_|_line'), (fetched_at, update_id))
FROM asked a
LEFT JOIN distinct_updates u ON u.event_id = a.event_id AND u.team_type = a.team_type AND fetched_at <= cutoff
GROUP BY a.event_id, a.team_type, hours_before, cutoff
