-- uses: staged_game_arrivals
SELECT * EXCLUDE (landed_at, fits) FROM staged_game_arrivals WHERE fits
