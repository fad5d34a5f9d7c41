-- uses: narrowed_lines
SELECT game_id, team_id, player_id, start_position,
       CASE WHEN mins <> 'None' THEN COLUMNS(* EXCLUDE (game_id, team_id, player_id, start_position)) END
FROM narrowed_lines
