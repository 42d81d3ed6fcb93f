-- Each team's last ten graded games, and its streak of covers, before each graded game.
-- uses: grade_spreads, dated_games
SELECT game_id, team_id, g.season, (count(*) OVER recent)::INT AS prior_games,
       avg(CASE grade WHEN 'cover' THEN 1 WHEN 'loss' THEN 0 END) OVER recent AS prior_beat_rate,
       avg(cover_margin) OVER recent AS prior_mean_cover_margin,
       coalesce(length(regexp_extract(string_agg(grade[1], '') OVER earlier, 'c*$')), 0)::INT AS cover_streak
FROM grade_spreads g JOIN dated_games USING (game_id)
WINDOW team AS (PARTITION BY g.season, team_id ORDER BY game_no),
       recent AS (team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
       earlier AS (team ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
