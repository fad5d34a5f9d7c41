-- uses: staged_box_score_arrivals
SELECT * EXCLUDE (landed_at, fits) FROM staged_box_score_arrivals WHERE fits
