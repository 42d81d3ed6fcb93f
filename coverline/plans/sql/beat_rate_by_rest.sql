-- Records by venue and days since the team's previous game of the season.
-- uses: grade_spreads, game_sides
SELECT team_type, least(greatest(days_since - 1, 0), 3)::INT AS rest_days, count(*) AS games,
       count(*) FILTER (grade = 'cover') AS covers, count(*) FILTER (grade = 'push') AS pushes,
       count(*) FILTER (grade = 'loss') AS losses, covers / nullif(covers + losses, 0) AS beat_rate
FROM grade_spreads
JOIN (
    SELECT game_id, team_id,
           game_date - lag(game_date) OVER (PARTITION BY season, team_id ORDER BY game_no) AS days_since
    FROM game_sides
) USING (game_id, team_id)
WHERE days_since IS NOT NULL
GROUP BY team_type, rest_days
