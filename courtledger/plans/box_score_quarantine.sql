-- uses: judged_box_scores
FROM judged_box_scores WHERE reason IS NOT NULL
