-- The stats on which a team's row and the sum of its players differ.
WITH team AS (
    FROM (SELECT * EXCLUDE (wl, tov, poss, mins) FROM team_game_logs)
    UNPIVOT (value FOR stat IN (COLUMNS(* EXCLUDE (game_id, team_id))))
), players AS (
    SELECT game_id, team_id, stat, sum(value)::BIGINT AS player_sum, count(*) AS logs
    FROM (SELECT * EXCLUDE (player_id, wl, tov, poss, mins) FROM player_game_logs)
    UNPIVOT (value FOR stat IN (COLUMNS(* EXCLUDE (game_id, team_id))))
    GROUP BY ALL
)
SELECT game_id, team_id, stat, value::BIGINT AS team_value, player_sum, coalesce(logs, 0) AS player_rows
FROM team FULL JOIN players USING (game_id, team_id, stat)
WHERE value IS DISTINCT FROM player_sum
