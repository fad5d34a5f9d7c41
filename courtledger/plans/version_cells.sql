-- uses: numbered_versions
-- One row per version of a box score and column.
SELECT version_id, of_game AS game_id, of_player AS player_id, column_name, field_value
FROM (SELECT *, game_id AS of_game, player_id AS of_player FROM numbered_versions)
UNPIVOT INCLUDE NULLS (field_value FOR column_name IN (COLUMNS(* EXCLUDE (version_id, of_game, of_player))))
