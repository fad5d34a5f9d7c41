-- uses: usable_cells
SELECT response_id, if(cell_text = '2022', 'active', 'retired') AS status FROM usable_cells WHERE header = 'TO_YEAR'
