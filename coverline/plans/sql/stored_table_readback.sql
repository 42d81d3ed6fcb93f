-- Size, distinct keys, incomplete rows and dangling references per stored table.
SELECT 'slug_fixes' AS table_name, count(*) AS row_count,
       count(DISTINCT (league_slug, book_slug, team_slug)) AS key_count,
       count(*) - (SELECT count(*) FROM slug_fixes WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows,
       0::BIGINT AS orphan_rows
FROM slug_fixes
UNION ALL
SELECT 'book_events', count(*), count(DISTINCT event_id),
       count(*) - (SELECT count(*) FROM book_events WHERE COLUMNS(*) IS NOT NULL), 0
FROM book_events
UNION ALL
SELECT 'team_odds', count(*), count(DISTINCT (event_id, team_type)),
       count(*) - (SELECT count(*) FROM team_odds WHERE NOT isnan(COLUMNS('odds_|_line'))),
       count(*) FILTER (event_id NOT IN (SELECT event_id FROM book_events))
FROM team_odds
UNION ALL
SELECT 'league_games', count(*), count(DISTINCT game_id),
       count(*) - (SELECT count(*) FROM league_games WHERE COLUMNS(*) IS NOT NULL), 0
FROM league_games
UNION ALL
SELECT 'team_game_logs', count(*), count(DISTINCT (game_id, team_id)),
       count(*) - (SELECT count(*) FROM team_game_logs WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(tov)),
       count(*) FILTER (game_id NOT IN (SELECT game_id FROM league_games))
FROM team_game_logs
UNION ALL
SELECT 'player_game_logs', count(*), count(DISTINCT (game_id, player_id)),
       count(*) - (SELECT count(*) FROM player_game_logs WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(mins)),
       count(*) FILTER (game_id NOT IN (SELECT game_id FROM league_games))
FROM player_game_logs
