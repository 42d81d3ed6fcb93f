-- Events with one side only, or whose sides disagree.
WITH paired AS (
    SELECT event_id, h.team_type IS NULL OR a.team_type IS NULL AS alone,
           h.spread_line AS home_spread, a.spread_line AS away_spread,
           h.total_points_line AS home_total, a.total_points_line AS away_total
    FROM (FROM team_odds WHERE team_type = 'Home') h
    FULL JOIN (FROM team_odds WHERE team_type = 'Away') a USING (event_id)
)
SELECT event_id, 'one_side' AS problem, NULL::DOUBLE AS home_value, NULL::DOUBLE AS away_value
FROM paired WHERE alone
UNION ALL
SELECT event_id, 'spread', home_spread, away_spread
FROM paired WHERE isfinite(home_spread) AND isfinite(away_spread) AND home_spread <> -away_spread
UNION ALL
SELECT event_id, 'total', home_total, away_total
FROM paired WHERE isfinite(home_total) AND isfinite(away_total) AND home_total <> away_total
