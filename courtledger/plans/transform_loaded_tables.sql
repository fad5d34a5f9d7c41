-- uses: load_raw_tables, full_refresh
SELECT table_name, loaded.row_count AS rows_before, loaded.column_count AS columns_before,
       built.row_count AS rows_after, built.column_count AS columns_after
FROM load_raw_tables loaded FULL JOIN full_refresh built USING (table_name)
