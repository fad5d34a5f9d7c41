-- uses: player_game_stats
FROM player_game_stats ORDER BY game_id, player_id LIMIT 10
