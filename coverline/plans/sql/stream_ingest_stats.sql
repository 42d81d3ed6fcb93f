-- The stream ends where the batch job does.
-- uses: ingest_stats
SELECT * FROM ingest_stats
