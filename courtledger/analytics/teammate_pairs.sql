-- uses: measured_game_log
SELECT team_id, a.player_id AS player_a, b.player_id AS player_b, count(*) AS games, avg(a.pts + b.pts) AS joint_pts,
       count(a.start_position || b.start_position) AS both_started
FROM measured_game_log a JOIN measured_game_log b USING (game_id, team_id)
WHERE a.played AND b.played AND a.player_id < b.player_id
GROUP BY ALL
