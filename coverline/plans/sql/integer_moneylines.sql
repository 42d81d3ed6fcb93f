-- Both moneylines of a game as whole numbers.
-- uses: odds_wide
SELECT payload_id, event_id,
       max(whole) FILTER (team_type = 'Away' AND whole = odds_moneyline) AS away_moneyline,
       max(whole) FILTER (team_type = 'Home' AND whole = odds_moneyline) AS home_moneyline
FROM (SELECT *, TRY_CAST(odds_moneyline AS INT) AS whole FROM odds_wide WHERE odds_moneyline IS NOT NULL)
GROUP BY ALL
