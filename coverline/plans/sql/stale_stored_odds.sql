-- Stored values that are missing or differ from a known closing value.
-- uses: opening_closing_lines
SELECT event_id, team_type, market, if(isfinite(kept), kept, NULL) AS stored_value, closing_value,
       abs(if(market = 'moneyline',
              100 * (if(stored_value > 0, 100, -stored_value) / (abs(stored_value) + 100)
                     - if(closing_value > 0, 100, -closing_value) / (abs(closing_value) + 100)),
              stored_value - closing_value)) AS difference
FROM (
    SELECT event_id, team_type, unnest(['spread', 'moneyline', 'total']) AS market,
           unnest([spread_line, odds_moneyline, total_points_line]) AS kept,
           unnest([close_spread, close_moneyline, close_total]) AS closing_value
    FROM team_odds JOIN opening_closing_lines USING (event_id, team_type)
)
WHERE closing_value IS NOT NULL AND kept IS DISTINCT FROM closing_value
