-- The player logs of scheduled games with minutes played.
-- uses: dated_games
SELECT l.*, game_no, game_date, season
FROM player_game_logs l JOIN dated_games USING (game_id)
WHERE isfinite(mins) AND mins > 0
