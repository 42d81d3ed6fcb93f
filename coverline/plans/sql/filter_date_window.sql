-- The player logs of a range of days within a season.
-- uses: dated_games
SELECT game_id, player_id, team_id, game_date, season, wl, mins, pts, poss
FROM player_game_logs JOIN dated_games USING (game_id)
WHERE game_date BETWEEN DATE '2022-08-01' AND DATE '2023-01-31' AND season = '2022-23'
