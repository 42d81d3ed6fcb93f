-- Outcomes with a label that names neither team, or a price that does not parse.
-- uses: pre_game_outcomes
SELECT payload_id, group_pos, odd_type, outcome_pos, 'unknown_label' AS problem, event_id, label, price_text
FROM pre_game_outcomes
WHERE odd_type <> 'Total' AND (label IS NULL OR label NOT IN (away_team_name, home_team_name))
UNION ALL
SELECT payload_id, group_pos, odd_type, outcome_pos, 'bad_price', event_id, label, price_text
FROM pre_game_outcomes
WHERE price_text IS NOT NULL AND price IS NULL
