-- uses: responses_with_a_row, flatten_result_sets
SELECT response_id, cell_text AS display_name
FROM responses_with_a_row
LEFT JOIN (FROM flatten_result_sets WHERE set_no = 0 AND row_no = 0 AND header = 'DISPLAY_NAME') USING (response_id)
