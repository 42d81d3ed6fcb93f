-- Each state of a side's odds, with the period in which it held.
-- uses: distinct_updates
WITH state AS (
    SELECT event_id, team_type, fetched_at, update_id,
           last_value(COLUMNS('odds_|_line') IGNORE NULLS)
               OVER (PARTITION BY event_id, team_type ORDER BY fetched_at, update_id)
    FROM distinct_updates
    WHERE team_type IN ('Home', 'Away')
), changed AS (
    SELECT *, [odds_moneyline, odds_spread, spread_line, total_points_line] AS odds
    FROM state
    WHERE list_count(odds) > 0
    QUALIFY odds IS DISTINCT FROM lag(odds) OVER (PARTITION BY event_id, team_type ORDER BY fetched_at, update_id)
)
SELECT event_id, team_type, row_number() OVER side AS version_no,
       fetched_at AS valid_from, lead(fetched_at) OVER side AS valid_to,
       odds_moneyline, odds_spread, spread_line, total_points_line
FROM changed
WINDOW side AS (PARTITION BY event_id, team_type ORDER BY fetched_at, update_id)
