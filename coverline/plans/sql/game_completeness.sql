-- What each scheduled game has of an event, spreads, scores and lineups.
-- uses: event_crosswalk, game_sides, appearances
SELECT *, CASE WHEN matched_events = 0 THEN 'no_event' WHEN spread_sides < 2 THEN 'no_spread'
               WHEN logged_sides < 2 THEN 'no_score' WHEN lineup_sides < 2 THEN 'no_lineup'
               ELSE 'complete' END AS status
FROM (
    SELECT g.game_id, coalesce(events_for_game, 0) AS matched_events, x.event_id,
           (SELECT count(*) FROM team_odds o
            WHERE o.event_id = x.event_id AND team_type IN ('Home', 'Away') AND isfinite(spread_line))::INT AS spread_sides,
           (SELECT count(*) FROM game_sides s SEMI JOIN team_game_logs USING (game_id, team_id)
            WHERE s.game_id = g.game_id)::INT AS logged_sides,
           (SELECT count(*) FROM game_sides s SEMI JOIN appearances USING (game_id, team_id)
            WHERE s.game_id = g.game_id)::INT AS lineup_sides
    FROM league_games g
    LEFT JOIN (FROM event_crosswalk WHERE is_chosen) x ON x.game_id = g.game_id
)
