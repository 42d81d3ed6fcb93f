-- Each team's record with and without each player.
-- uses: player_availability, grade_spreads
SELECT g.season, team_id, player_id,
       count(*) FILTER (available) AS games_with,
       count(*) FILTER (available AND grade = 'cover') AS covers_with,
       count(*) FILTER (available AND grade = 'loss') AS losses_with,
       count(*) FILTER (NOT available) AS games_without,
       count(*) FILTER (NOT available AND grade = 'cover') AS covers_without,
       count(*) FILTER (NOT available AND grade = 'loss') AS losses_without,
       covers_with / nullif(covers_with + losses_with, 0) AS rate_with,
       covers_without / nullif(covers_without + losses_without, 0) AS rate_without,
       rate_with - rate_without AS rate_gap
FROM player_availability JOIN grade_spreads g USING (game_id, team_id)
GROUP BY g.season, team_id, player_id
