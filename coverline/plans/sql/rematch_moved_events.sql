-- For each unmatched event, the nearest unmatched game of the same two teams within a week.
-- uses: event_crosswalk
SELECT event_id, game_id, (game_et::DATE - start_date::DATE)::INT AS days_moved,
       g.home_team_slug <> e.home_team_slug AS sides_swapped
FROM (FROM book_events ANTI JOIN event_crosswalk USING (event_id)) e
LEFT JOIN (FROM league_games ANTI JOIN event_crosswalk USING (game_id)) g
       ON least(g.home_team_slug, g.away_team_slug) = least(e.home_team_slug, e.away_team_slug)
      AND greatest(g.home_team_slug, g.away_team_slug) = greatest(e.home_team_slug, e.away_team_slug)
      AND game_et::DATE BETWEEN start_date::DATE - 7 AND start_date::DATE + 7
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY abs(epoch_us(game_et) - epoch_us(start_date)), game_id) = 1
