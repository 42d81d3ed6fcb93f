-- The league's record by the regulars that each side was missing.
-- uses: grade_spreads, lineup_shortfall
SELECT least(own.absent_regulars, 3)::INT AS regulars_out,
       least(other.absent_regulars, 3)::INT AS opponent_regulars_out,
       count(*) AS games, count(*) FILTER (grade = 'cover') AS covers,
       count(*) FILTER (grade = 'push') AS pushes, count(*) FILTER (grade = 'loss') AS losses,
       covers / nullif(covers + losses, 0) AS beat_rate, avg(cover_margin) AS mean_cover_margin
FROM grade_spreads g
JOIN lineup_shortfall own ON own.game_id = g.game_id AND own.team_id = g.team_id
JOIN lineup_shortfall other ON other.game_id = g.game_id AND other.team_id <> g.team_id
GROUP BY regulars_out, opponent_regulars_out
