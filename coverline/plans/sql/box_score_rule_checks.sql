-- The rules that each box score breaks.
WITH log AS (
    SELECT 'team_game_logs' AS source_table, team_id AS subject_id, * FROM team_game_logs
    UNION ALL BY NAME
    SELECT 'player_game_logs' AS source_table, player_id AS subject_id, * FROM player_game_logs
)
SELECT source_table, game_id, subject_id, 'points' AS broken_rule FROM log WHERE pts <> 2 * fgm::BIGINT + fg3m + ftm
UNION ALL
SELECT source_table, game_id, subject_id, 'rebounds' FROM log WHERE reb <> oreb::BIGINT + dreb
UNION ALL
SELECT source_table, game_id, subject_id, 'shots' FROM log WHERE fgm > fga OR fg3m > least(fg3a, fgm) OR ftm > fta
UNION ALL
SELECT 'team_game_logs', game_id, t.team_id, 'winner'
FROM team_game_logs t JOIN team_game_logs o USING (game_id)
WHERE t.team_id <> o.team_id
  AND game_id IN (SELECT game_id FROM team_game_logs GROUP BY game_id HAVING count(*) = 2)
  AND t.wl IS DISTINCT FROM CASE WHEN t.pts > o.pts THEN 'W' WHEN t.pts < o.pts THEN 'L' END
