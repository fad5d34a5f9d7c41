-- uses: usable_cells
FROM (SELECT response_id, lower(header) AS field, cell_text FROM usable_cells)
PIVOT (max(cell_text) FOR field IN (
    'person_id', 'first_name', 'last_name', 'jersey', 'birthdate', 'school', 'country', 'height', 'weight',
    'draft_year', 'draft_round', 'draft_number', 'position', 'from_year', 'to_year'))
