WITH dangling(check_name, key_1, key_2) AS (
    SELECT 'game_home_team', home_team_id, NULL FROM games ANTI JOIN teams ON team_id = home_team_id
    UNION ALL SELECT 'game_visitor_team', visitor_team_id, NULL FROM games ANTI JOIN teams ON team_id = visitor_team_id
    UNION ALL SELECT 'box_game', game_id, NULL FROM game_details ANTI JOIN games USING (game_id)
    UNION ALL SELECT 'box_team', team_id, NULL FROM game_details ANTI JOIN teams USING (team_id)
    UNION ALL SELECT 'box_player', player_id, NULL FROM game_details ANTI JOIN player_ids USING (player_id)
    UNION ALL SELECT 'correction_box', game_id, player_id
              FROM corrections ANTI JOIN game_details USING (game_id, player_id) WHERE player_id IS NOT NULL
)
SELECT *, count(*) AS child_rows FROM dangling WHERE key_1 IS NOT NULL GROUP BY ALL
