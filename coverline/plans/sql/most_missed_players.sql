-- The three lowest one-sided exact p-values per team and season.
-- uses: beat_rate_by_availability
WITH term AS (
    SELECT *, covers_with + covers_without AS c, losses_with + losses_without AS l,
           covers_without + losses_without AS n, unnest(range(covers_without + 1)) AS k
    FROM beat_rate_by_availability WHERE rate_gap IS NOT NULL
), tested AS (
    SELECT season, team_id, player_id, rate_gap,
           sum(exp(lgamma(c + 1) - lgamma(k + 1) - lgamma(c - k + 1)
                 + lgamma(l + 1) - lgamma(n - k + 1) - lgamma(l - n + k + 1)
                 - lgamma(c + l + 1) + lgamma(n + 1) + lgamma(c + l - n + 1))) AS p_value
    FROM term WHERE n - k <= l
    GROUP BY ALL
)
SELECT season, team_id,
       (row_number() OVER (PARTITION BY season, team_id ORDER BY round(p_value, 6), player_id))::INT AS place,
       player_id, rate_gap, p_value
FROM tested
QUALIFY place <= 3
