-- uses: stage_game_details, player_basics
SELECT player_id FROM stage_game_details EXCEPT SELECT player_id FROM player_basics
