-- The stream ends where the batch job does.
-- uses: upsert_odds
SELECT * FROM upsert_odds
