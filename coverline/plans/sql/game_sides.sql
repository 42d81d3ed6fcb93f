-- Each game from the home side and from the away side.
-- uses: dated_games
SELECT game_id, game_no, game_date, season, unnest(['Home', 'Away']) AS team_type,
       unnest([home_team_id, away_team_id]) AS team_id, unnest([away_team_id, home_team_id]) AS opponent_id
FROM dated_games
