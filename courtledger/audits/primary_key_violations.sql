WITH keys(table_name, key_1, key_2, has_null) AS (
    SELECT 'teams', team_id, NULL, team_id IS NULL FROM teams
    UNION ALL SELECT 'games', game_id, NULL, game_id IS NULL FROM games
    UNION ALL SELECT 'game_details', game_id, player_id, (game_id || player_id) IS NULL FROM game_details
    UNION ALL SELECT 'player_ids', player_id, NULL, player_id IS NULL FROM player_ids
    UNION ALL SELECT 'seasons', season, season_type, (season || season_type) IS NULL FROM seasons
)
SELECT table_name, key_1, key_2, count(*) AS row_count, if(has_null, 'null_key', 'duplicate') AS problem
FROM keys
GROUP BY table_name, key_1, key_2, has_null
HAVING has_null OR count(*) > 1
