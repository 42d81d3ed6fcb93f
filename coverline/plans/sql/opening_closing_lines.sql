-- Each side's first and last finite values up to the start.
-- uses: distinct_updates
SELECT event_id, team_type, count(*) AS quotes,
       arg_min(spread_line, place) FILTER (isfinite(spread_line)) AS open_spread,
       arg_max(spread_line, place) FILTER (isfinite(spread_line)) AS close_spread,
       close_spread - open_spread AS spread_move,
       arg_min(odds_moneyline, place) FILTER (isfinite(odds_moneyline)) AS open_moneyline,
       arg_max(odds_moneyline, place) FILTER (isfinite(odds_moneyline)) AS close_moneyline,
       arg_min(total_points_line, place) FILTER (isfinite(total_points_line)) AS open_total,
       arg_max(total_points_line, place) FILTER (isfinite(total_points_line)) AS close_total
FROM (SELECT *, (fetched_at, update_id) AS place FROM distinct_updates)
JOIN book_events USING (event_id)
WHERE team_type IN ('Home', 'Away') AND fetched_at <= start_date + INTERVAL 5 HOUR
GROUP BY event_id, team_type
