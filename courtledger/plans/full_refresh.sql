-- uses: clean_teams, player_basics, game_basics, player_game_stats, season_stats
WITH stored AS (
    SELECT 'seasons' AS table_name, [*COLUMNS(*)] AS gaps FROM (SELECT COLUMNS(*) IS NULL FROM seasons)
    UNION ALL SELECT 'teams', [*COLUMNS(*)] FROM (SELECT COLUMNS(*) IS NULL FROM clean_teams)
    UNION ALL SELECT 'player_basics', [*COLUMNS(*)] FROM (SELECT COLUMNS(*) IS NULL FROM player_basics)
    UNION ALL SELECT 'game_basics', [*COLUMNS(*)] FROM (SELECT COLUMNS(*) IS NULL FROM game_basics)
    UNION ALL SELECT 'player_game_stats', [*COLUMNS(*)] FROM (SELECT COLUMNS(*) IS NULL FROM player_game_stats)
    UNION ALL SELECT 'player_team_season_stats', [*COLUMNS(*)] FROM (SELECT COLUMNS(*) IS NULL FROM season_stats)
)
SELECT table_name, count(gaps) AS row_count, column_count,
       coalesce(sum(len(list_filter(gaps, lambda gap: gap))), 0)::BIGINT AS null_cells
FROM (VALUES ('seasons', 4), ('teams', 13), ('player_basics', 15), ('game_basics', 9), ('player_game_stats', 24),
             ('player_team_season_stats', 24)) t(table_name, column_count)
LEFT JOIN stored USING (table_name)
GROUP BY table_name, column_count
