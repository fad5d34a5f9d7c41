-- uses: full_refresh
SELECT table_name, row_count,
       CASE WHEN table_name IN ('player_game_stats', 'player_team_season_stats') THEN 2 ELSE 1 END AS built_in_attempt
FROM full_refresh
