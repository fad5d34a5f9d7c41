SELECT * EXCLUDE (landed_at)
FROM game_details
WHERE (game_id || team_id || team_abbreviation || player_id || player_name) IS NULL
