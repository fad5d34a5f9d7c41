-- uses: loaded_teams, stage_games, stage_game_details, player_basics
WITH stored AS (
    SELECT 'teams' AS table_name, [*COLUMNS(*)] AS cells FROM loaded_teams
    UNION ALL SELECT 'games', [*COLUMNS(*)] FROM stage_games
    UNION ALL SELECT 'game_details', [*COLUMNS(*)] FROM stage_game_details
    UNION ALL SELECT 'player_basics', [*COLUMNS(*)] FROM player_basics
)
SELECT table_name, count(cells) AS row_count, column_count,
       coalesce(sum(len(list_filter(cells, lambda v: v = 'None'))), 0)::BIGINT AS none_cells
FROM (VALUES ('teams', 14), ('games', 21), ('game_details', 29), ('player_basics', 15)) t(table_name, column_count)
LEFT JOIN stored USING (table_name)
GROUP BY table_name, column_count
