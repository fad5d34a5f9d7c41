FROM player_payloads SEMI JOIN player_ids USING (player_id)
