-- uses: raw_value_counts
SELECT column_name, text, occurrences,
       CASE WHEN text NOT IN ('', 'None')
           THEN format('{:,.3f}', round_even(ratio * 1000, 0) / 1000 + 0.0) END AS reading
FROM (
    SELECT *, coalesce(try_cast(regexp_extract(replace(text, chr(39), ' '),
                                               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE), 0) AS ratio
    FROM raw_value_counts
    WHERE table_name = 'game_details' AND ends_with(column_name, '_pct')
)
