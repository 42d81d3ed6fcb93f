-- One schedule row per entry of each scoreboard.
-- uses: responses
SELECT payload_id, (pos - 1)::INT AS game_pos, fetched_at,
       g ->> 'gameId' AS game_id,
       TRY_CAST(rtrim(g ->> 'gameEt', 'Z') AS TIMESTAMP) AS game_et,
       TRY_CAST(regexp_extract(g ->> '$.awayTeam.teamId', '^[+-]?\d+$') AS BIGINT) AS away_team_id,
       g ->> '$.awayTeam.teamTricode' AS away_team_slug,
       away_team_slug || ' ' || (g ->> '$.awayTeam.teamName') AS away_team_name,
       TRY_CAST(regexp_extract(g ->> '$.homeTeam.teamId', '^[+-]?\d+$') AS BIGINT) AS home_team_id,
       g ->> '$.homeTeam.teamTricode' AS home_team_slug,
       home_team_slug || ' ' || (g ->> '$.homeTeam.teamName') AS home_team_name
FROM (
    SELECT payload_id, fetched_at, unnest(games) AS g, generate_subscripts(games, 1) AS pos
    FROM (SELECT *, items -> '$[*]' AS games FROM responses WHERE feed = 'scoreboard')
)
