-- The responses that are set aside.
-- uses: judged_responses
SELECT source_table, payload_id, feed, fetched_at, reason FROM judged_responses WHERE reason IS NOT NULL
