-- uses: version_cells
SELECT game_id, player_id, column_name, field_value, count(*) AS versions
FROM version_cells
GROUP BY game_id, player_id, column_name, field_value
QUALIFY count(*) OVER (PARTITION BY game_id, player_id, column_name) > 1
