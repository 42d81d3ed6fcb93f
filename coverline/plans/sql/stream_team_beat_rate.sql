-- The stream ends where the batch report does.
-- uses: team_beat_rate
SELECT * FROM team_beat_rate
