-- Events and games with the same home slug on the same day.
SELECT event_id, game_id, game_et::DATE AS game_date,
       count(*) OVER (PARTITION BY game_id) AS events_for_game,
       event_id = max(event_id) OVER (PARTITION BY game_id) AS is_chosen
FROM book_events e
JOIN league_games g ON e.start_date::DATE = g.game_et::DATE AND e.home_team_slug = g.home_team_slug
