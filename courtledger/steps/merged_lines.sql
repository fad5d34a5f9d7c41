-- uses: formatted_box_scores
SELECT DISTINCT * EXCLUDE (landed_at) FROM formatted_box_scores
