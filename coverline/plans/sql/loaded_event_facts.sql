-- Each merged event at its Eastern start, with its home lines, first game and that game's points.
-- uses: ingest_book_events, merged_odds, ingest_schedule, ingest_team_logs, ingest_player_logs
SELECT *, (SELECT coalesce(sum(pts), 0)::BIGINT FROM ingest_team_logs l WHERE l.game_id = x.game_id) AS team_pts,
          (SELECT coalesce(sum(pts), 0)::BIGINT FROM ingest_player_logs l WHERE l.game_id = x.game_id) AS player_pts
FROM (
    SELECT e.event_id, start_date, e.away_team_slug, e.home_team_slug, spread_line, total_points_line,
           min(game_id) AS game_id
    FROM (SELECT * REPLACE (timezone('America/New_York', timezone('UTC', start_date + INTERVAL 5 HOUR)) AS start_date)
          FROM ingest_book_events) e
    LEFT JOIN (FROM merged_odds WHERE team_type = 'Home') o ON o.event_id = e.event_id
    LEFT JOIN ingest_schedule g ON g.game_et::DATE = start_date::DATE AND g.home_team_slug = e.home_team_slug
    GROUP BY ALL
) x
