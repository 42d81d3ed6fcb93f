-- The stream ends where the batch job does.
-- uses: ingest_odds
SELECT * FROM ingest_odds
