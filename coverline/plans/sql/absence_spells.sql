-- Unbroken runs of games that a player missed.
-- uses: player_availability, dated_games
WITH numbered AS (
    SELECT a.*, row_number() OVER (PARTITION BY a.season, team_id, player_id ORDER BY game_no) AS n,
           n - row_number() OVER (PARTITION BY a.season, team_id, player_id, available ORDER BY game_no) AS run
    FROM player_availability a JOIN dated_games USING (game_id)
), spell AS (
    SELECT team_id, player_id, arg_min(game_id, n) AS first_game_id, season, min(game_date) AS first_date,
           max(game_date) AS last_date, count(*) AS games_missed, max(n) + 1 AS n
    FROM numbered WHERE NOT available
    GROUP BY season, team_id, player_id, run
)
SELECT spell.* EXCLUDE (n), game_date AS return_date
FROM spell LEFT JOIN numbered USING (season, team_id, player_id, n)
