-- The stored player statistics that differ after the merge.
-- uses: ingest_player_logs
WITH stored AS (
    FROM (SELECT game_id, player_id, COLUMNS(* EXCLUDE (game_id, player_id, team_id, wl))::DOUBLE FROM player_game_logs)
    UNPIVOT (old_value FOR stat IN (COLUMNS(* EXCLUDE (game_id, player_id))))
), merged AS (
    FROM (SELECT game_id, player_id, COLUMNS(* EXCLUDE (game_id, player_id, team_id, wl))::DOUBLE FROM ingest_player_logs)
    UNPIVOT (new_value FOR stat IN (COLUMNS(* EXCLUDE (game_id, player_id))))
)
SELECT * FROM stored JOIN merged USING (game_id, player_id, stat) WHERE old_value <> new_value
