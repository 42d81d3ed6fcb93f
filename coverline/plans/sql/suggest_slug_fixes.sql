-- For each slug that the league does not know, the slug that its opponents met most often.
WITH vote AS (
    SELECT e.home_team_slug AS book_slug, g.home_team_slug AS team_slug
    FROM book_events e
    LEFT JOIN league_games g ON game_et::DATE = start_date::DATE AND g.away_team_slug = e.away_team_slug
    UNION ALL
    SELECT e.away_team_slug, g.away_team_slug
    FROM book_events e
    LEFT JOIN league_games g ON game_et::DATE = start_date::DATE AND g.home_team_slug = e.home_team_slug
)
SELECT book_slug, team_slug, count(team_slug) AS votes,
       (sum(count(team_slug)) OVER (PARTITION BY book_slug))::BIGINT AS total_votes
FROM vote
WHERE book_slug NOT IN (SELECT unnest([home_team_slug, away_team_slug]) FROM league_games)
GROUP BY book_slug, team_slug
QUALIFY row_number() OVER (PARTITION BY book_slug ORDER BY count(team_slug) DESC, team_slug) = 1
