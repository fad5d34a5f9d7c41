-- uses: normalize_box_scores
SELECT *, row_number() OVER () AS version_id FROM normalize_box_scores
