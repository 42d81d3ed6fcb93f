-- Each team's record against the spread per season.
-- uses: grade_spreads
SELECT season, team_id, count(*) AS games, count(*) FILTER (grade = 'cover') AS covers,
       count(*) FILTER (grade = 'push') AS pushes, count(*) FILTER (grade = 'loss') AS losses,
       covers / nullif(covers + losses, 0) AS beat_rate
FROM grade_spreads
GROUP BY season, team_id
