-- Log counts before and after the merge, for the games of the backfilled days.
-- uses: ingest_schedule, ingest_team_logs, ingest_player_logs
SELECT game_id, game_et::DATE AS game_date,
       strftime(game_et - INTERVAL 8 MONTH, '%Y-') || strftime(game_et + INTERVAL 4 MONTH, '%y') AS season,
       (SELECT count(*) FROM team_game_logs l WHERE l.game_id = g.game_id) AS team_rows_before,
       (SELECT count(*) FROM ingest_team_logs l WHERE l.game_id = g.game_id) AS team_rows_after,
       (SELECT count(*) FROM player_game_logs l WHERE l.game_id = g.game_id) AS player_rows_before,
       (SELECT count(*) FROM ingest_player_logs l WHERE l.game_id = g.game_id) AS player_rows_after
FROM ingest_schedule g
WHERE game_et::DATE BETWEEN DATE '2023-10-20' AND DATE '2024-01-31'
