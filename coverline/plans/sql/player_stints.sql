-- Unbroken runs of a player's appearances for one team.
-- uses: appearances
SELECT player_id, season, (row_number() OVER career)::INT AS stint_no, team_id,
       min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS appearances,
       lead(team_id) OVER career AS next_team_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY game_no)
            - row_number() OVER (PARTITION BY player_id, season, team_id ORDER BY game_no) AS run
    FROM appearances
)
GROUP BY player_id, season, team_id, run
WINDOW career AS (PARTITION BY player_id, season ORDER BY min(game_no))
