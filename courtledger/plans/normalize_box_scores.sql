-- uses: box_score_versions
SELECT * EXCLUDE (landed_at) FROM box_score_versions
