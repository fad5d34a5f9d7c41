-- uses: game_sides, measured_game_log
SELECT *, CASE WHEN header_pts IS NULL THEN 'no_score' WHEN players = 0 THEN 'no_box_scores'
               WHEN box_pts = header_pts THEN 'match' WHEN box_pts < header_pts THEN 'box_low'
                   ELSE 'box_high' END AS verdict
FROM (SELECT game_id, side, team_id, score AS header_pts, count(player_id) AS players, sum(pts) AS box_pts
      FROM game_sides LEFT JOIN measured_game_log USING (game_id, team_id)
      GROUP BY ALL)
