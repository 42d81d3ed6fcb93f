-- Every missing or overlong value of the decoded rows, and every ragged log row.
-- uses: translated_events, scoreboard_games, result_set_cells, result_set_rows
WITH cell AS (
    SELECT 'sportsbook' AS feed, payload_id, event_pos AS row_pos, name, value
    FROM (SELECT payload_id, event_pos, COLUMNS(* EXCLUDE (payload_id, event_pos, fetched_at))::VARCHAR
          FROM translated_events)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (payload_id, event_pos))))
    UNION ALL
    SELECT 'scoreboard', payload_id, game_pos, name, value
    FROM (SELECT payload_id, game_pos, COLUMNS(* EXCLUDE (payload_id, game_pos, fetched_at))::VARCHAR
          FROM scoreboard_games)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (payload_id, game_pos))))
    UNION ALL
    SELECT feed, payload_id, row_pos, name, value FROM result_set_cells
)
SELECT feed, payload_id, row_pos, name AS column_name, if(value IS NULL, 'missing', 'too_long') AS violation
FROM cell
WHERE value IS NULL
   OR length(value) > CASE WHEN name LIKE '%team_slug' THEN 3 WHEN name LIKE '%team_name' THEN 30
                           WHEN name = 'game_id' THEN 25 WHEN name = 'wl' THEN 1 END
UNION ALL
SELECT feed, payload_id, row_pos, name, 'too_large' FROM result_set_cells WHERE too_large
UNION ALL
SELECT feed, payload_id, row_pos, '*', 'ragged' FROM result_set_rows WHERE ragged
