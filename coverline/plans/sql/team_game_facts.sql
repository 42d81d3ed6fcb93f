-- Each side of each game with its odds, score, grade and absences.
-- uses: priced_sides, grade_spreads, lineup_shortfall
SELECT game_id, team_id, opponent_id, s.team_type, s.game_date, s.season, s.event_id,
       odds_moneyline, odds_spread, s.spread_line, total_points_line, pts, opponent_pts,
       grade, absent_players, absent_regulars
FROM priced_sides s
LEFT JOIN grade_spreads USING (game_id, team_id)
LEFT JOIN lineup_shortfall USING (game_id, team_id)
