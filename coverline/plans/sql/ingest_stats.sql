-- Row counts and control totals per game over the three merged league tables.
-- uses: ingest_schedule, ingest_team_logs, ingest_player_logs
SELECT game_id, max(game_et) AS game_et, coalesce(sum(COLUMNS('^team_|^player_')), 0)::BIGINT
FROM (
    SELECT game_id, game_et FROM ingest_schedule
    UNION ALL BY NAME
    SELECT game_id, 1 AS team_rows, pts AS team_pts, ast AS team_ast, poss AS team_poss FROM ingest_team_logs
    UNION ALL BY NAME
    SELECT game_id, 1 AS player_rows, pts AS player_pts, ast AS player_ast, poss AS player_poss FROM ingest_player_logs
)
GROUP BY game_id
