-- uses: stage_game_details, clean_teams
SELECT game_id, team_id, player_id, team_abbreviation, abbreviation
FROM stage_game_details LEFT JOIN clean_teams USING (team_id)
