-- Games and events paired by day and away slug, with those that have no partner.
SELECT coalesce(g.away_team_slug, e.away_team_slug) AS away_team_slug,
       game_et::DATE AS game_date, CASE WHEN game_id IS NOT NULL THEN true END AS in_league,
       start_date::DATE AS event_date, CASE WHEN event_id IS NOT NULL THEN true END AS in_odds
FROM league_games g
FULL JOIN book_events e ON g.away_team_slug = e.away_team_slug AND game_et::DATE = start_date::DATE
