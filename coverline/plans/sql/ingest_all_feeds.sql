-- What merging both feeds inserts and changes in each table.
-- uses: ingest_book_events, merged_odds, ingest_schedule, ingest_team_logs, ingest_player_logs
WITH counted (table_name, rows_before, rows_after, unchanged) AS (
    SELECT 'book_events', (SELECT count(*) FROM book_events), (SELECT count(*) FROM ingest_book_events), count(*)
    FROM (FROM book_events INTERSECT FROM ingest_book_events)
    UNION ALL
    SELECT 'team_odds', (SELECT count(*) FROM team_odds), (SELECT count(*) FROM merged_odds), count(*)
    FROM (SELECT event_id, team_type, if(isnan(COLUMNS('odds_|_line')), NULL, COLUMNS('odds_|_line')) FROM team_odds
          INTERSECT FROM merged_odds)
    UNION ALL
    SELECT 'league_games', (SELECT count(*) FROM league_games), (SELECT count(*) FROM ingest_schedule), count(*)
    FROM (FROM league_games INTERSECT FROM ingest_schedule)
    UNION ALL
    SELECT 'team_game_logs', (SELECT count(*) FROM team_game_logs), (SELECT count(*) FROM ingest_team_logs), count(*)
    FROM (FROM team_game_logs INTERSECT FROM ingest_team_logs)
    UNION ALL
    SELECT 'player_game_logs', (SELECT count(*) FROM player_game_logs), (SELECT count(*) FROM ingest_player_logs), count(*)
    FROM (FROM player_game_logs INTERSECT FROM ingest_player_logs)
)
SELECT table_name, rows_before, rows_after - rows_before AS inserted,
       rows_before - unchanged AS changed, unchanged, rows_after
FROM counted
