-- Upcoming games with each slug that has exactly one correction translated.
-- uses: sportsbook_events
WITH fix AS (
    SELECT book_slug, any_value(team_slug) AS team_slug
    FROM slug_fixes WHERE league_slug = 'HOOP' GROUP BY book_slug HAVING count(DISTINCT team_slug) = 1
)
SELECT e.* REPLACE (coalesce(away.team_slug, away_team_slug) AS away_team_slug,
                    coalesce(home.team_slug, home_team_slug) AS home_team_slug)
FROM sportsbook_events e
LEFT JOIN fix away ON away.book_slug = e.away_team_slug
LEFT JOIN fix home ON home.book_slug = e.home_team_slug
