-- Records by every subset of season, venue and standing.
-- uses: grade_spreads
SELECT coalesce(s.season, 'ALL') AS season, coalesce(s.team_type, 'ALL') AS team_type,
       coalesce(s.standing, 'ALL') AS standing, count(*) AS games, count(*) FILTER (grade = 'cover') AS covers,
       count(*) FILTER (grade = 'push') AS pushes, count(*) FILTER (grade = 'loss') AS losses,
       covers / nullif(covers + losses, 0) AS beat_rate
FROM (SELECT *, ['favourite', 'even', 'underdog'][sign(spread_line) + 2] AS standing FROM grade_spreads) s
GROUP BY CUBE (s.season, s.team_type, s.standing)
HAVING count(*) > 0
