-- uses: raw_cells
-- Each distinct raw text of each column, how often it occurs, and its leading number.
SELECT table_name, column_name, cell AS text, count(*) AS occurrences,
       CASE WHEN cell IS NOT NULL
            THEN coalesce(try_cast(regexp_extract(cell, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE), 0)
       END AS number
FROM raw_cells
GROUP BY table_name, column_name, cell
