-- A teammate's mean minutes and points with and without a player.
-- uses: player_availability, appearances
SELECT season, team_id, p.player_id, m.player_id AS teammate_id,
       count(*) FILTER (available) AS games_with, count(*) FILTER (NOT available) AS games_without,
       avg(mins) FILTER (available) AS mins_with, avg(mins) FILTER (NOT available) AS mins_without,
       avg(pts) FILTER (available) AS pts_with, avg(pts) FILTER (NOT available) AS pts_without
FROM player_availability p JOIN appearances m USING (game_id, team_id, season)
WHERE p.player_id <> m.player_id
GROUP BY ALL
HAVING games_without > 0
