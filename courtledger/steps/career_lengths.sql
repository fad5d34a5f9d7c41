-- uses: usable_cells
SELECT response_id,
       coalesce(max(try_cast(cell_text AS INT)) FILTER (header = 'TO_YEAR' AND NOT blank)
                - max(try_cast(cell_text AS INT)) FILTER (header = 'FROM_YEAR' AND NOT blank), 0) AS years
FROM usable_cells
GROUP BY response_id
