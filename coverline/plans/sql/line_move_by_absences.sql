-- Line movement and beat rates at the open and the close, by regulars missing.
-- uses: grade_spreads, lineup_shortfall, opening_closing_lines
SELECT season, least(absent_regulars, 3)::INT AS regulars_out, count(*) AS games,
       avg(spread_move) AS mean_spread_move,
       avg((nullif(margin + open_spread, 0) > 0)::INT) AS open_beat_rate,
       avg((nullif(margin + close_spread, 0) > 0)::INT) AS close_beat_rate
FROM grade_spreads
JOIN lineup_shortfall USING (game_id, team_id, season)
JOIN opening_closing_lines USING (event_id, team_type)
WHERE open_spread IS NOT NULL
GROUP BY ALL
