-- The last base row of each team and game with the possessions of its last advanced row.
-- uses: valid_log_rows
SELECT b.* EXCLUDE (payload_id, row_pos, feed, fetched_at, player_id, mins, poss, recency),
       a.poss, trunc(b.mins)::INT AS mins
FROM valid_log_rows b JOIN valid_log_rows a ON a.game_id = b.game_id AND a.team_id = b.team_id
WHERE b.feed = 'team_base' AND a.feed = 'team_advanced' AND b.recency = 1 AND a.recency = 1
