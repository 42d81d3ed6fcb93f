-- Keys with a valid row in only one feed of their pair.
-- uses: valid_log_rows
SELECT if(feed LIKE '%base', replace(feed, 'base', 'advanced'), replace(feed, 'advanced', 'base')) AS missing_feed,
       game_id, team_id, coalesce(player_id, team_id) AS subject_id,
       count(*) AS times_sent, max(fetched_at) AS last_fetched_at
FROM valid_log_rows r
WHERE NOT EXISTS (
    SELECT 1 FROM valid_log_rows o
    WHERE o.feed <> r.feed AND o.game_id = r.game_id AND o.team_id = r.team_id
      AND o.player_id IS NOT DISTINCT FROM r.player_id
)
GROUP BY ALL
