-- The scoreboard rows that the schedule table accepts.
-- uses: scoreboard_games
SELECT * FROM scoreboard_games
WHERE COLUMNS(*) IS NOT NULL AND length(game_id) <= 25
  AND greatest(length(away_team_slug), length(home_team_slug)) <= 3
  AND greatest(length(away_team_name), length(home_team_name)) <= 30
