-- uses: game_basics
-- Each game once from either side.
SELECT game_id, game_date_est, season, season_type, 'home' AS side, home_team_id AS team_id,
       visitor_team_id AS opponent_id, pts_home AS score, pts_home::BIGINT - pts_away AS margin
FROM game_basics
UNION ALL
SELECT game_id, game_date_est, season, season_type, 'away', visitor_team_id, home_team_id, pts_away,
       pts_away::BIGINT - pts_home
FROM game_basics
