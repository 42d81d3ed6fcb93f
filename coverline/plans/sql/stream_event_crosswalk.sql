-- The stream finds the same pairs as the batch job.
-- uses: event_crosswalk
SELECT event_id, game_id, game_date FROM event_crosswalk
