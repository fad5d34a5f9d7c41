-- uses: raw_value_counts
SELECT column_name, text, occurrences,
       if(text IS NULL, NULL, try_cast(coalesce(nullif(regexp_extract(text, '^ *[+-]?\d+'), ''), '0') AS BIGINT))
           AS reading
FROM raw_value_counts
WHERE table_name = 'game_details' AND regexp_full_match(column_name, 'f(g|g3|t)[ma]')
