-- A spread bet on each team whose absent players had so far mattered less than its opponent's.
-- uses: player_availability, grade_spreads, priced_sides
WITH gap AS (
    SELECT a.game_id, a.team_id,
           if(least(count(*) FILTER (e.available), count(*) FILTER (NOT e.available)) >= 5,
              avg((grade = 'cover')::INT) FILTER (e.available)
              - avg((grade = 'cover')::INT) FILTER (NOT e.available), 0) AS gap
    FROM player_availability a
    JOIN player_availability e ON e.season = a.season AND e.team_id = a.team_id
                              AND e.player_id = a.player_id AND e.game_date < a.game_date
    JOIN grade_spreads g ON g.game_id = e.game_id AND g.team_id = e.team_id
    WHERE NOT a.available AND grade <> 'push'
    GROUP BY a.game_id, a.team_id, a.player_id
), cost AS (
    SELECT game_id, team_id, coalesce(sum(gap), 0) AS cost
    FROM (SELECT DISTINCT game_id, team_id FROM player_availability WHERE available)
    LEFT JOIN gap USING (game_id, team_id)
    GROUP BY ALL
), bet AS (
    SELECT g.game_id, g.team_id, g.season, g.game_date, round(other.cost - own.cost, 9) AS edge, grade,
           CASE WHEN grade = 'loss' THEN -1 WHEN grade = 'push' THEN 0
                WHEN odds_spread > 0 THEN odds_spread / 100 ELSE 100 / -odds_spread END AS profit
    FROM grade_spreads g
    JOIN priced_sides s ON s.game_id = g.game_id AND s.team_id = g.team_id
    JOIN cost own ON own.game_id = g.game_id AND own.team_id = g.team_id
    JOIN cost other ON other.game_id = g.game_id AND other.team_id = s.opponent_id
    WHERE edge > 0 AND isfinite(odds_spread) AND abs(odds_spread) >= 100
)
SELECT *, round(sum(profit) OVER (PARTITION BY season ORDER BY game_date), 9) + 0 AS season_profit FROM bet
