-- Each side that has a score and a finite spread, graded.
-- uses: priced_sides
SELECT game_id, team_id, team_type, event_id, game_date, season, spread_line, margin,
       margin + spread_line AS cover_margin,
       CASE sign(cover_margin) WHEN 1 THEN 'cover' WHEN 0 THEN 'push' ELSE 'loss' END AS grade
FROM priced_sides
WHERE margin IS NOT NULL AND isfinite(spread_line)
