-- uses: contested_box_scores
SELECT count(*) AS duplicate_keys FROM contested_box_scores
