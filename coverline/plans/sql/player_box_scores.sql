-- The last complete box score per game, team and player.
-- uses: paired_player_rows
SELECT * EXCLUDE (payload_id, row_pos, fetched_at, recency) FROM paired_player_rows WHERE recency = 1
