-- Each player's production per 100 possessions in a season.
-- uses: appearances
SELECT season, player_id, count(*) AS games, sum(mins) AS total_mins, sum(poss)::BIGINT AS total_poss,
       100 * sum(pts) / total_poss AS pts_100, 100 * sum(fg3a) / total_poss AS fg3a_100,
       100 * sum(reb) / total_poss AS reb_100, 100 * sum(ast) / total_poss AS ast_100,
       100 * sum(stl) / total_poss AS stl_100, 100 * sum(blk) / total_poss AS blk_100,
       sum(pts) / nullif(2 * (sum(fga) + 0.44::DOUBLE * sum(fta)), 0) AS true_shooting
FROM appearances
WHERE poss > 0
GROUP BY season, player_id
