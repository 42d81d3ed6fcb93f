-- The team logs after all complete box scores have been merged.
-- uses: team_box_scores
SELECT * FROM team_game_logs ANTI JOIN team_box_scores USING (game_id, team_id)
UNION ALL BY NAME
SELECT * FROM team_box_scores
