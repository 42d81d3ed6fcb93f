-- The return on one unit per game, by team, season and market.
-- uses: priced_sides
WITH bet AS (
    SELECT season, team_id, 'Spread' AS market, odds_spread AS price, margin + spread_line AS lead FROM priced_sides
    UNION ALL
    SELECT season, team_id, 'Moneyline', odds_moneyline, margin FROM priced_sides
), settled AS (
    SELECT *, CASE WHEN lead < 0 THEN -1 WHEN lead = 0 THEN 0
                   WHEN price > 0 THEN price / 100 ELSE 100 / -price END AS gain
    FROM bet WHERE isfinite(lead) AND isfinite(price) AND abs(price) >= 100
)
SELECT season, team_id, market, count(*) AS bets, count(*) FILTER (lead > 0) AS wins,
       round(sum(gain), 9) + 0 AS profit, round(sum(gain) / count(*), 9) + 0 AS return_per_bet
FROM settled
GROUP BY ALL
