-- Each side of a game between two teams, with the odds of its chosen event and both scores.
-- uses: game_sides, event_crosswalk
SELECT s.*, x.event_id, if(isnan(COLUMNS('odds_|_line')), NULL, COLUMNS('odds_|_line')), own.pts, other.pts AS opponent_pts,
       own.pts::BIGINT - other.pts AS margin
FROM game_sides s
LEFT JOIN (FROM event_crosswalk WHERE is_chosen) x ON x.game_id = s.game_id
LEFT JOIN team_odds o ON o.event_id = x.event_id AND o.team_type = s.team_type
LEFT JOIN team_game_logs own ON own.game_id = s.game_id AND own.team_id = s.team_id
LEFT JOIN team_game_logs other ON other.game_id = s.game_id AND other.team_id = s.opponent_id
WHERE s.team_id <> s.opponent_id
