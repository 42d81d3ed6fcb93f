-- Runs of consecutive days, within a season, on which a team of some game has no logs.
-- uses: game_sides
WITH lacking AS (
    SELECT 'team_game_logs' AS log_table, * FROM game_sides ANTI JOIN team_game_logs USING (game_id, team_id)
    UNION ALL
    SELECT 'player_game_logs', * FROM game_sides ANTI JOIN player_game_logs USING (game_id, team_id)
)
SELECT log_table, season, min(game_date) AS date_from, max(game_date) AS date_to,
       count(DISTINCT game_id) AS games
FROM (
    SELECT *, game_date - (dense_rank() OVER (PARTITION BY log_table ORDER BY game_date))::INT AS run
    FROM lacking
)
GROUP BY log_table, season, run
