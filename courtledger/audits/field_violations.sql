-- uses: raw_cells
SELECT table_name, game_id, player_id, column_name, if(cell IS NULL, 'null', 'too_long') AS problem,
       length(cell)::INT AS value_length
FROM raw_cells
WHERE table_name <> 'teams' AND (
    cell IS NULL AND column_name IN ('game_date_est', 'game_id', 'team_id', 'team_abbreviation', 'player_id',
        'player_name')
    OR length(cell) > CASE
        WHEN column_name = 'comment_text' THEN 256
        WHEN regexp_full_match(column_name, 'mins|pts|f(g|g3|t)[ma]|[od]?reb|ast|stl|blk|tos|pf|plus_minus') THEN 8
        ELSE 64 END
)
