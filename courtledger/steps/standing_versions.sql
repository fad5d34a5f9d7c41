-- uses: flagged_versions
SELECT * EXCLUDE (corrected) FROM flagged_versions WHERE NOT corrected
