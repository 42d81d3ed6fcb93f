-- Pace, ratings, shooting and rebounding per team and season.
-- uses: game_sides
SELECT season, s.team_id, count(*) AS games, 48 * sum(t.poss) / sum(t.mins) AS pace,
       100 * sum(t.pts) / sum(t.poss) AS off_rating, 100 * sum(o.pts) / sum(o.poss) AS def_rating,
       (sum(t.fgm) + sum(t.fg3m) / 2) / nullif(sum(t.fga), 0) AS effective_fg,
       sum(t.oreb) / nullif(sum(t.oreb) + sum(o.dreb), 0) AS oreb_share
FROM game_sides s
JOIN team_game_logs t ON t.game_id = s.game_id AND t.team_id = s.team_id
JOIN team_game_logs o ON o.game_id = s.game_id AND o.team_id = s.opponent_id
WHERE s.team_id <> s.opponent_id AND least(t.poss, t.mins, o.poss, o.mins) > 0
GROUP BY ALL
