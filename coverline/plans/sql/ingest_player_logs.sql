-- The player logs after all complete box scores have been merged. A log keeps its first team.
-- uses: paired_player_rows
SELECT * EXCLUDE (fetched_at, payload_id, row_pos)
         REPLACE (first(team_id) OVER (log ORDER BY fetched_at, payload_id, row_pos) AS team_id)
FROM (
    SELECT *, TIMESTAMP '-infinity' AS fetched_at FROM player_game_logs
    UNION ALL BY NAME
    SELECT * EXCLUDE (recency) FROM paired_player_rows
)
WINDOW log AS (PARTITION BY game_id, player_id)
QUALIFY row_number() OVER (log ORDER BY fetched_at DESC, payload_id DESC, row_pos DESC) = 1
