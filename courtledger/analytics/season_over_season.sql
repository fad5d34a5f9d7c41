-- uses: measured_game_log
SELECT *, cume_dist() OVER (PARTITION BY season ORDER BY pts) AS pts_percentile,
       lag(season) OVER career AS previous_season, lag(pts) OVER career AS previous_pts,
       pts - lag(pts) OVER career AS pts_change
FROM (SELECT player_id, season, count(*) AS games, avg(pts) AS pts
      FROM measured_game_log WHERE played AND season_type = 'regular' GROUP BY player_id, season)
WINDOW career AS (PARTITION BY player_id ORDER BY season)
