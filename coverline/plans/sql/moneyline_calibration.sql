-- Implied home win chances, without the book's cut, against results.
-- uses: priced_sides
WITH side AS (
    SELECT *, if(m > 0, 100 / (m + 100), -m / (100 - m)) AS implied
    FROM (SELECT game_id, team_type, margin, odds_moneyline AS m FROM priced_sides)
    WHERE margin IS NOT NULL AND isfinite(m) AND abs(m) >= 100
), game AS (
    SELECT h.margin, h.implied / (h.implied + a.implied) AS p, h.implied + a.implied - 1 AS overround
    FROM side h JOIN side a USING (game_id)
    WHERE h.team_type = 'Home' AND a.team_type = 'Away'
)
SELECT least(floor(round(10 * p, 9)), 9)::INT AS band, count(*) AS games, avg(p) AS mean_probability,
       avg((margin > 0)::INT) AS home_win_rate, avg(overround) AS mean_overround
FROM game
GROUP BY band
