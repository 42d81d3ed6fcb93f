-- The log rows as named, typed columns.
-- uses: result_set_cells
SELECT payload_id, row_pos, feed, fetched_at,
       c['game_id'] AS game_id, c['team_id']::BIGINT AS team_id, c['player_id']::BIGINT AS player_id,
       c['wl'] AS wl, c['mins']::DOUBLE AS mins, c['pts']::INT AS pts,
       c['fgm']::INT AS fgm, c['fga']::INT AS fga, c['fg3m']::INT AS fg3m, c['fg3a']::INT AS fg3a,
       c['ftm']::INT AS ftm, c['fta']::INT AS fta,
       c['oreb']::INT AS oreb, c['dreb']::INT AS dreb, c['reb']::INT AS reb,
       c['ast']::INT AS ast, c['tov']::DOUBLE AS tov, c['stl']::INT AS stl,
       c['blk']::INT AS blk, c['blka']::INT AS blka, c['pf']::INT AS pf, c['pfd']::INT AS pfd,
       c['poss']::INT AS poss
FROM (
    SELECT payload_id, row_pos, feed, fetched_at, map_from_entries(list((name, value))) AS c
    FROM result_set_cells GROUP BY ALL
)
