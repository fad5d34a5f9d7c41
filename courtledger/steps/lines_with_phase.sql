-- uses: stage_game_details, game_basics
SELECT game_id, team_id, player_id, game_date_est, season, season_type
FROM stage_game_details LEFT JOIN game_basics USING (game_id)
