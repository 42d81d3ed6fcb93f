-- First prices and last lines per snapshot, upcoming game and side.
-- uses: pre_game_outcomes
WITH side AS (
    SELECT payload_id, event_id,
           CASE WHEN label = home_team_name THEN 'Home' ELSE 'Away' END AS team_type, fetched_at,
           arg_min(price, [group_pos, outcome_pos]) FILTER (odd_type = 'Moneyline') AS odds_moneyline,
           arg_min(price, [group_pos, outcome_pos]) FILTER (odd_type = 'Spread') AS odds_spread,
           arg_max(line, [group_pos, outcome_pos]) FILTER (odd_type = 'Spread') AS spread_line
    FROM pre_game_outcomes
    WHERE odd_type <> 'Total' AND coalesce(label, '') NOT IN ('Over', 'Under')
    GROUP BY ALL
), total AS (
    SELECT payload_id, event_id, arg_max(line, [group_pos, outcome_pos]) AS total_points_line
    FROM pre_game_outcomes
    WHERE odd_type = 'Total' AND label = 'Over'
    GROUP BY ALL
)
SELECT * FROM side LEFT JOIN total USING (payload_id, event_id)
WHERE coalesce(odds_moneyline, odds_spread) IS NOT NULL
