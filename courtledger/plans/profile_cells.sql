-- uses: flatten_result_sets
-- The cells that the player table needs, from the first row of each response's first result set.
SELECT response_id, header, cell_type, cell_text,
       CASE cell_type WHEN 'null' THEN true WHEN 'string' THEN cell_text = '' WHEN 'boolean' THEN cell_text = 'false'
                      WHEN 'number' THEN try_cast(cell_text AS DOUBLE) = 0 ELSE false END AS blank
FROM flatten_result_sets
WHERE set_no = 0 AND row_no = 0
  AND header IN ('PERSON_ID', 'FIRST_NAME', 'LAST_NAME', 'JERSEY', 'BIRTHDATE', 'SCHOOL', 'COUNTRY', 'HEIGHT',
                 'WEIGHT', 'DRAFT_YEAR', 'DRAFT_ROUND', 'DRAFT_NUMBER', 'POSITION', 'FROM_YEAR', 'TO_YEAR')
