-- uses: stage_game_details
SELECT * EXCLUDE (team_abbreviation, team_city, player_name, nickname, comment_text) FROM stage_game_details
