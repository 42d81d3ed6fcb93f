-- Each header that a log feed has sent, with its camel-case name.
-- uses: judged_responses
SELECT feed, header, nullif(lower(joined[1]) || joined[2:], '') AS camel_name,
       count(DISTINCT payload_id) AS payloads, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT *, array_to_string(list_transform(regexp_extract_all(header, '\pL+|[^\pL_ -]'),
                                             lambda w: upper(w[1]) || lower(w[2:])), '') AS joined
    FROM (SELECT payload_id, feed, fetched_at, unnest(headers) AS header
          FROM judged_responses WHERE required IS NOT NULL)
    WHERE header IS NOT NULL
)
GROUP BY ALL
