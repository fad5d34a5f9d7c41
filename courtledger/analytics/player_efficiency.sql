-- uses: measured_game_log
SELECT player_id, season, season_type, team_id, count(*) AS games,
       sum(pts) / nullif(2 * (sum(fga) + 0.44 * sum(fta)), 0) AS true_shooting,
       (sum(fgm) + 0.5 * sum(fg3m)) / nullif(sum(fga), 0) AS effective_fg,
       36 * sum(pts) / nullif(sum(mins), 0) AS pts_per_36,
       sum(plays) / nullif(sum(team_plays), 0) AS play_share
FROM (SELECT *, fga + 0.44 * fta + tos AS plays, sum(plays) OVER (PARTITION BY game_id, team_id) AS team_plays
      FROM measured_game_log WHERE played)
GROUP BY player_id, season, season_type, team_id
