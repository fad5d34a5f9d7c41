-- uses: flagged_versions
FROM (SELECT player_id, game_id, count(*) AS dup, count(*) FILTER (NOT corrected) AS dup_after
      FROM flagged_versions GROUP BY ALL)
WHERE dup > 1
