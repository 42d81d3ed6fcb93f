-- Each distinct response of both feeds. doc is null unless the body is one JSON object.
SELECT *, doc -> CASE feed WHEN 'sportsbook' THEN '$.eventGroup.events'
                           WHEN 'scoreboard' THEN '$.scoreboard.games'
                           ELSE '$.resultSets[0].rowSet' END AS items
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
    FROM (
        SELECT 'book_payloads' AS source_table, payload_id, 'sportsbook' AS feed, fetched_at, body
        FROM book_payloads
        UNION
        SELECT 'stats_payloads', payload_id, feed, fetched_at, body FROM stats_payloads
    )
)
