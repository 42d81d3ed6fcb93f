-- Each appearance ties a player to its team's games until their next appearance of the season.
-- uses: appearances, game_sides
SELECT DISTINCT s.game_id, s.team_id, player_id, s.game_date, s.season, s.game_id = a.game_id AS available
FROM (
    SELECT *, lead(game_no) OVER (PARTITION BY player_id, season ORDER BY game_no) AS next_no FROM appearances
) a
JOIN game_sides s ON s.team_id = a.team_id AND s.season = a.season
WHERE s.game_no >= a.game_no AND (next_no IS NULL OR s.game_no < next_no)
