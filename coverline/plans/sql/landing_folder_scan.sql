-- Responses, characters and listed items per feed and day.
-- uses: responses
SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS payloads,
       sum(coalesce(length(body), 0))::BIGINT AS body_chars,
       sum(coalesce(json_array_length(items), 0))::BIGINT AS listed_items
FROM responses
GROUP BY ALL
