-- Each response with the headers that its feed requires and the reason, if any, to set it aside.
-- uses: responses
SELECT *,
       CASE WHEN source_table = 'stats_payloads' AND feed <> 'scoreboard' AND required IS NULL THEN 'unknown_feed'
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(items) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN required IS NOT NULL AND json_type(doc, '$.resultSets[0].headers') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN required IS NOT NULL
             AND (list_unique(headers) < len(headers) OR NOT list_has_all(headers, required)) THEN 'bad_headers'
            WHEN json_array_length(items) = 0 THEN 'no_items' END AS reason
FROM (
    SELECT *, doc ->> '$.resultSets[0].headers[*]' AS headers,
           CASE WHEN regexp_full_match(feed, '(team|player)_(base|advanced)') THEN string_split(
               'GAME_ID TEAM_ID ' || if(feed LIKE 'player%', 'PLAYER_ID ', '') || if(
                   feed LIKE '%base',
                   'WL MIN PTS FGM FGA FG3M FG3A FTM FTA OREB DREB REB AST TOV STL BLK BLKA PF PFD',
                   'POSS'), ' ') END AS required
    FROM responses
)
