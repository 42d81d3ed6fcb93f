-- Each announced start time of a game, and how long it stood.
-- uses: valid_scoreboard_games
SELECT game_id, (row_number() OVER versions)::INT AS version_no, game_et,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
       (game_et::DATE - lag(game_et::DATE) OVER versions)::INT AS days_moved
FROM (
    SELECT * FROM valid_scoreboard_games
    QUALIFY game_et IS DISTINCT FROM
            lag(game_et) OVER (PARTITION BY game_id ORDER BY fetched_at, payload_id, game_pos)
)
WINDOW versions AS (PARTITION BY game_id ORDER BY fetched_at, payload_id, game_pos)
