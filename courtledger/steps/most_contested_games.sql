-- uses: candidates_per_game
SELECT (row_number() OVER (ORDER BY dup DESC, game_id))::INT AS place, * FROM candidates_per_game QUALIFY place <= 5
