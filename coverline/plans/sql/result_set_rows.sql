-- The raw rows of usable log responses.
-- uses: judged_responses
SELECT payload_id, (pos - 1)::INT AS row_pos, feed, fetched_at, headers, required,
       sent ->> '$[*]' AS cells, len(cells) IS DISTINCT FROM len(headers) AS ragged
FROM (
    SELECT payload_id, feed, fetched_at, headers, required,
           unnest(row_set) AS sent, generate_subscripts(row_set, 1) AS pos
    FROM (SELECT *, items -> '$[*]' AS row_set FROM judged_responses WHERE reason IS NULL AND required IS NOT NULL)
)
