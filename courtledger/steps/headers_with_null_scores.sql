-- uses: stage_games
SELECT * REPLACE (nullif(pts_home, 'None') AS pts_home, nullif(pts_away, 'None') AS pts_away) FROM stage_games
