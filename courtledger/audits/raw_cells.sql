-- One row per value in the three delivered files, with the ids of its row.
WITH files AS (
    FROM (SELECT 'game_details' AS table_name, game_id AS of_game, player_id AS of_player, * EXCLUDE (landed_at)
          FROM game_details)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, of_game, of_player))))
    UNION ALL BY NAME
    FROM (SELECT 'games' AS table_name, game_id AS of_game, * EXCLUDE (landed_at) FROM games)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, of_game))))
    UNION ALL BY NAME
    FROM (SELECT 'teams' AS table_name, * EXCLUDE (line_no) FROM teams)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, of_game AS game_id, of_player AS player_id, column_name, cell FROM files
