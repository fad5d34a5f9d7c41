-- uses: raw_cells
WITH text_columns AS (
    SELECT 'teams' AS table_name, column_name FROM (DESCRIBE teams) WHERE column_type = 'VARCHAR'
    UNION ALL SELECT 'games', column_name FROM (DESCRIBE games) WHERE column_type = 'VARCHAR'
    UNION ALL SELECT 'game_details', column_name FROM (DESCRIBE game_details) WHERE column_type = 'VARCHAR'
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(cell) AS null_values,
       count(*) FILTER (cell = '') AS empty_values, count(*) FILTER (cell = 'None') AS none_values,
       count(*) FILTER (regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) AS numeric_values,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length
FROM text_columns LEFT JOIN (SELECT *, true AS present FROM raw_cells) USING (table_name, column_name)
GROUP BY table_name, column_name
