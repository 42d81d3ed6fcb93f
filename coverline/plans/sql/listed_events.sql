-- Every entry of each snapshot's event list, whatever its state.
-- uses: snapshots
SELECT payload_id, (pos - 1)::INT AS event_pos, fetched_at,
       TRY_CAST(regexp_extract(e ->> 'eventId', '^[+-]?\d+$') AS BIGINT) AS event_id,
       TRY_CAST(rtrim(e ->> 'startDate', 'Z') AS TIMESTAMP) - INTERVAL 5 HOUR AS start_date,
       e ->> 'teamShortName1' AS away_team_slug,
       e ->> 'teamShortName2' AS home_team_slug,
       regexp_replace(string_split(e ->> 'nameIdentifier', ' @ ')[1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS away_team_name,
       regexp_replace(string_split(e ->> 'nameIdentifier', ' @ ')[2], '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS home_team_name,
       e ->> '$.eventStatus.state' AS game_state,
       coalesce(game_state = 'NOT_STARTED' AND contains(e ->> 'nameIdentifier', ' @ '), false) AS upcoming
FROM (SELECT payload_id, fetched_at, unnest(events) AS e, generate_subscripts(events, 1) AS pos FROM snapshots)
