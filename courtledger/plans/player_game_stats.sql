-- uses: judged_box_scores
SELECT * EXCLUDE (reason) FROM judged_box_scores WHERE reason IS NULL
