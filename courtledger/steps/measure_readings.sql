-- uses: raw_value_counts
SELECT column_name, text, occurrences,
       number AS reading
FROM raw_value_counts
WHERE table_name = 'game_details' AND regexp_full_match(column_name,
       'mins|pts|f(g|g3|t)[ma]|[od]reb|ast|stl|blk|tos|pf|plus_minus')
