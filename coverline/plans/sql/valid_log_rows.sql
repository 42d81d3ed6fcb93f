-- The log rows that have all their feed requires. recency is 1 for the last of a feed and key.
-- uses: decode_result_set, result_set_cells
SELECT *, row_number() OVER (PARTITION BY feed, game_id, team_id, player_id
                             ORDER BY fetched_at DESC, payload_id DESC, row_pos DESC) AS recency
FROM decode_result_set
ANTI JOIN (SELECT payload_id, row_pos FROM result_set_cells WHERE value IS NULL OR too_large)
     USING (payload_id, row_pos)
WHERE length(game_id) <= 25 AND coalesce(length(wl), 0) <= 1
