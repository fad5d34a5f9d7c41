-- uses: measured_game_log
SELECT player_id, game_id, game_date_est, (row_number() OVER career)::INT AS game_no, pts,
       avg(pts) OVER (career ROWS 9 PRECEDING) AS last10_pts, sum(pts) OVER career AS career_pts,
       (game_date_est - lag(game_date_est) OVER career)::INT AS days_since_last,
       coalesce(pts > max(pts) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS career_high
FROM measured_game_log
WHERE played
WINDOW career AS (PARTITION BY player_id ORDER BY game_date_est, game_id)
