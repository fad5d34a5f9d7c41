-- uses: clean_teams, player_basics, game_basics, player_game_stats, season_stats
WITH cells AS (
    SELECT 'seasons' AS table_name, [UNPACK(alias(COLUMNS(*)))] AS names,
           [UNPACK(typeof(COLUMNS(*)))] AS kinds, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM seasons
    UNION ALL
    SELECT 'teams' AS table_name, [UNPACK(alias(COLUMNS(*)))] AS names,
           [UNPACK(typeof(COLUMNS(*)))] AS kinds, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM clean_teams
    UNION ALL
    SELECT 'player_basics' AS table_name, [UNPACK(alias(COLUMNS(*)))] AS names,
           [UNPACK(typeof(COLUMNS(*)))] AS kinds, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM player_basics
    UNION ALL
    SELECT 'game_basics' AS table_name, [UNPACK(alias(COLUMNS(*)))] AS names,
           [UNPACK(typeof(COLUMNS(*)))] AS kinds, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM game_basics
    UNION ALL
    SELECT 'player_game_stats' AS table_name, [UNPACK(alias(COLUMNS(*)))] AS names,
           [UNPACK(typeof(COLUMNS(*)))] AS kinds, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM player_game_stats
    UNION ALL
    SELECT 'player_team_season_stats' AS table_name, [UNPACK(alias(COLUMNS(*)))] AS names,
           [UNPACK(typeof(COLUMNS(*)))] AS kinds, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM season_stats
)
SELECT table_name, column_name, column_no::INT AS column_no,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(kind) END AS column_type,
       count(*) AS row_count, count(*) - count(text) AS null_values, count(*) FILTER (text = '') AS empty_values,
       count(DISTINCT text) AS distinct_values
FROM (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no, unnest(kinds) AS kind,
           unnest(texts) AS text
    FROM cells
)
GROUP BY ALL
