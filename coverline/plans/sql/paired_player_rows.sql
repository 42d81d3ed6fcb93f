-- Every valid player base row that has an advanced partner, with that partner's last possessions.
-- uses: valid_log_rows
SELECT b.game_id, b.player_id,
       b.* EXCLUDE (game_id, player_id, feed) REPLACE (trunc(b.tov)::INT AS tov, a.poss AS poss)
FROM valid_log_rows b
JOIN valid_log_rows a ON a.game_id = b.game_id AND a.team_id = b.team_id AND a.player_id = b.player_id
WHERE b.feed = 'player_base' AND a.feed = 'player_advanced' AND a.recency = 1
