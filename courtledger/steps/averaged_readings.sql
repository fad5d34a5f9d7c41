-- uses: raw_value_counts
SELECT column_name, text, occurrences,
       coalesce(number, 0) AS reading
FROM raw_value_counts
WHERE table_name = 'game_details' AND column_name IN ('mins', 'plus_minus')
