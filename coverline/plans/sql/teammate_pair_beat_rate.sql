-- A team's record by which of two players took part.
-- uses: grade_spreads, player_availability
SELECT season, team_id, a.player_id AS player_a, b.player_id AS player_b,
       ['neither', 'only_a', 'only_b', 'both'][1 + a.available::INT + 2 * b.available::INT] AS lineup,
       count(*) AS games, count(*) FILTER (grade = 'cover') AS covers,
       count(*) FILTER (grade = 'loss') AS losses, covers / nullif(covers + losses, 0) AS beat_rate
FROM grade_spreads
JOIN player_availability a USING (game_id, team_id, season)
JOIN player_availability b USING (game_id, team_id, season)
WHERE a.player_id < b.player_id
GROUP BY season, team_id, player_a, player_b, lineup
