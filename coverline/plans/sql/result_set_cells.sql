-- One row per required cell of the well-shaped log rows. value is null if the cell does not parse.
-- uses: result_set_rows
SELECT payload_id, row_pos, feed, fetched_at, if(header = 'MIN', 'mins', lower(header)) AS name,
       CASE WHEN header IN ('GAME_ID', 'WL') THEN cell
            WHEN header IN ('MIN', 'TOV') THEN if(regexp_full_match(cell, '[+-]?\d+(\.\d+)?'), cell, NULL)
            WHEN NOT regexp_full_match(cell, '[+-]?\d+') THEN NULL
            WHEN header IN ('TEAM_ID', 'PLAYER_ID') THEN TRY_CAST(cell AS BIGINT)::VARCHAR
            ELSE TRY_CAST(cell AS INT)::VARCHAR END AS value,
       (feed, header) IN (('team_base', 'MIN'), ('player_base', 'TOV'))
           AND trunc(TRY_CAST(value AS DOUBLE)) NOT BETWEEN -2147483648 AND 2147483647 AS too_large
FROM (
    SELECT payload_id, row_pos, feed, fetched_at, required, unnest(headers) AS header, unnest(cells) AS cell
    FROM result_set_rows WHERE NOT ragged
)
WHERE list_contains(required, header)
