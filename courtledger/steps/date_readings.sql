-- uses: raw_value_counts
SELECT column_name, text, occurrences,
       if(text[:4] = '0000', NULL, try_cast(regexp_extract(text, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE)) AS reading
FROM raw_value_counts
WHERE table_name = 'games' AND column_name = 'game_date_est'
