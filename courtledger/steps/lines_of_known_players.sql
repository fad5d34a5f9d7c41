-- uses: narrowed_lines, player_basics
FROM narrowed_lines SEMI JOIN player_basics USING (player_id)
