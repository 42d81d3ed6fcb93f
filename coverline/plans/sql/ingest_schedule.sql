-- The schedule after all scoreboards have been merged.
-- uses: valid_scoreboard_games
SELECT * EXCLUDE (payload_id, game_pos, fetched_at) FROM valid_scoreboard_games
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, payload_id DESC, game_pos DESC) = 1
UNION ALL BY NAME
SELECT * FROM league_games ANTI JOIN valid_scoreboard_games USING (game_id)
