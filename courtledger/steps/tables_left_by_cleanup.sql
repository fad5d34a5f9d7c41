-- uses: game_basics
SELECT 'game_basics' AS table_name, count(*) AS row_count, 9 AS column_count FROM game_basics
