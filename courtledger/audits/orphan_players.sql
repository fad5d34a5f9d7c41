-- uses: flagged_versions, player_basics
SELECT player_id, count(*) AS box_scores, count(DISTINCT game_id) AS games,
       coalesce(player_id IN (SELECT player_id FROM player_ids), false) AS listed
FROM flagged_versions ANTI JOIN player_basics USING (player_id)
WHERE NOT corrected
GROUP BY player_id
