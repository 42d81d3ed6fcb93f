-- Beat rates with and without each player, over the merged tables in place of the stored ones.
-- uses: ingest_book_events, merged_odds, ingest_schedule, ingest_team_logs, ingest_player_logs
WITH book_events AS (FROM ingest_book_events),
     team_odds AS (FROM merged_odds),
     league_games AS (FROM ingest_schedule),
     team_game_logs AS (FROM ingest_team_logs),
     player_game_logs AS (FROM ingest_player_logs)
SELECT * FROM (
-- statement: beat_rate_by_availability
)
