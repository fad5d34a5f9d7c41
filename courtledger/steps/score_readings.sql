-- uses: raw_value_counts
SELECT column_name, text, occurrences,
       round(try_cast(regexp_extract(text, '^[+-]?\d{1,9}(\.\d+)?$') AS DECIMAL(38, 28)))::INT AS reading
FROM raw_value_counts
WHERE table_name = 'games' AND column_name IN ('pts_home', 'pts_away')
