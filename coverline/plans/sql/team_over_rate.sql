-- Each team's games against the points total, per season.
-- uses: priced_sides
SELECT season, team_id, count(*) AS games, count(*) FILTER (excess > 0) AS overs,
       count(*) FILTER (excess = 0) AS pushes, count(*) FILTER (excess < 0) AS unders,
       overs / nullif(overs + unders, 0) AS over_rate, avg(excess) AS mean_excess
FROM (SELECT *, pts::BIGINT + opponent_pts - total_points_line AS excess FROM priced_sides)
WHERE isfinite(excess)
GROUP BY season, team_id
