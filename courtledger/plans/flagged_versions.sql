-- uses: numbered_versions, version_cells
SELECT * EXCLUDE (version_id),
       version_id IN (
           SELECT version_id FROM version_cells cell JOIN corrections rule USING (game_id, player_id)
           WHERE lower(rule.column_name) = cell.column_name AND rule.bad_value IS NOT DISTINCT FROM cell.field_value
       ) AS corrected
FROM numbered_versions
