-- Deliveries, distinct responses and unusable ones per league feed and day.
-- uses: quarantine_payloads
SELECT p.feed, p.fetched_at::DATE AS fetch_date, count(*) AS deliveries, count(DISTINCT p.payload_id) AS payloads,
       count(DISTINCT q.payload_id) AS unusable, max(p.fetched_at) FILTER (reason IS NULL) AS last_good_at
FROM stats_payloads p
LEFT JOIN quarantine_payloads q ON q.payload_id = p.payload_id AND source_table = 'stats_payloads'
GROUP BY ALL
