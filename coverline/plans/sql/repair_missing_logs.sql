-- The played games that lacked logs, with what they have after the merge and why that is not all.
-- uses: ingest_schedule, ingest_team_logs, ingest_player_logs, decode_result_set, unpaired_log_rows
WITH side AS (
    SELECT game_id, game_et::DATE AS game_date, unnest([home_team_id, away_team_id]) AS team_id
    FROM ingest_schedule WHERE game_et < DATE '2024-09-01'
), counted AS (
    SELECT game_id, game_date,
           sum(((game_id, team_id) IN (SELECT (game_id, team_id) FROM ingest_team_logs))::INT)::INT AS logged_sides,
           sum(((game_id, team_id) IN (SELECT (game_id, team_id) FROM ingest_player_logs
                                       WHERE isfinite(mins) AND mins > 0))::INT)::INT AS lineup_sides
    FROM side
    GROUP BY game_id, game_date
    HAVING NOT bool_and((game_id, team_id) IN (SELECT (game_id, team_id) FROM team_game_logs)
                        AND (game_id, team_id) IN (SELECT (game_id, team_id) FROM player_game_logs
                                                   WHERE isfinite(mins) AND mins > 0))
)
SELECT *, CASE WHEN logged_sides = 2 AND lineup_sides = 2 THEN 'repaired'
               WHEN NOT EXISTS (FROM decode_result_set d WHERE d.game_id = c.game_id) THEN 'not_landed'
               WHEN game_id IN (SELECT game_id FROM unpaired_log_rows) THEN 'unpaired'
               ELSE 'unusable' END AS status
FROM counted c
