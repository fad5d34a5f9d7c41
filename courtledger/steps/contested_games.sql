-- uses: candidates_per_game
SELECT game_id, dup AS row_count, 'duplicate' AS problem FROM candidates_per_game WHERE dup > 1
