-- Each team's absences in a game, weighed by the absent players' earlier minutes.
-- uses: player_availability, appearances, dated_games
WITH member AS (
    SELECT r.game_id, r.team_id, r.player_id, r.season, available,
           arg_max(a.mins, a.game_no) AS last_mins, avg(a.mins) FILTER (a.team_id = r.team_id) AS mean_mins
    FROM player_availability r
    JOIN dated_games g ON g.game_id = r.game_id
    JOIN appearances a ON a.player_id = r.player_id AND a.season = r.season AND a.game_no <= g.game_no
    GROUP BY ALL
)
SELECT game_id, team_id, season, count(*) AS roster_size, count(*) FILTER (NOT available) AS absent_players,
       count(*) FILTER (NOT available AND last_mins >= 24) AS absent_regulars,
       coalesce(sum(mean_mins) FILTER (NOT available), 0) AS missing_mins
FROM member
GROUP BY ALL
HAVING bool_or(available)
