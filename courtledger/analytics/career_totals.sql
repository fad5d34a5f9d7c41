-- uses: measured_game_log
SELECT player_id, CASE grouping(season, season_type) WHEN 0 THEN 'phase' WHEN 1 THEN 'season'
       ELSE 'career' END AS grain,
       season, season_type, count(*) AS games, count(DISTINCT team_id) AS teams, sum(pts) AS pts, sum(reb) AS reb,
       sum(ast) AS ast, max(pts) AS best_pts
FROM measured_game_log
WHERE played
GROUP BY player_id, ROLLUP (season, season_type)
