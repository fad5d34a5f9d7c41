-- uses: duplicate_box_score_keys
SELECT game_id, player_id, dup FROM duplicate_box_score_keys
