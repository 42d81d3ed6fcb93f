-- The schedule with each game's date, season and place in the order of all games.
SELECT *, game_et::DATE AS game_date,
       strftime(game_et - INTERVAL 8 MONTH, '%Y-') || strftime(game_et + INTERVAL 4 MONTH, '%y') AS season,
       row_number() OVER (ORDER BY game_et, game_id) AS game_no
FROM league_games
