-- The facts of each event when all five tables start empty.
WITH book_events AS (FROM main.book_events LIMIT 0),
     team_odds AS (FROM main.team_odds LIMIT 0),
     league_games AS (FROM main.league_games LIMIT 0),
     team_game_logs AS (FROM main.team_game_logs LIMIT 0),
     player_game_logs AS (FROM main.player_game_logs LIMIT 0)
SELECT * FROM (
-- statement: loaded_event_facts
)
