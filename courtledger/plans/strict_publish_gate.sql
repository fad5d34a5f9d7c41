-- uses: typed_headers, candidate_games, staged_box_score_arrivals, judged_box_scores, clean_teams
WITH boxes AS (
    FROM judged_box_scores WHERE coalesce(reason, '') NOT IN ('corrected', 'unknown_player')
), counts(check_name, violations) AS (
    SELECT 'game_width', count(*) FROM typed_headers WHERE NOT fits
    UNION ALL SELECT 'box_width', count(*) FROM staged_box_score_arrivals WHERE NOT fits
    UNION ALL SELECT 'game_types', count(*) FROM typed_headers WHERE fits AND unreadable IS NOT NULL
    UNION ALL SELECT 'game_key', count(*) FROM (SELECT 1 FROM candidate_games GROUP BY game_id HAVING count(*) > 1)
    UNION ALL SELECT 'game_home_team', count(*) FROM candidate_games ANTI JOIN clean_teams ON team_id = home_team_id
    UNION ALL SELECT 'game_visitor_team', count(*) FROM candidate_games
        ANTI JOIN clean_teams ON team_id = visitor_team_id
    UNION ALL SELECT 'box_key', count(*) FROM (SELECT 1 FROM boxes GROUP BY game_id, player_id HAVING count(*) > 1)
    UNION ALL SELECT 'box_game', count(*) FROM boxes ANTI JOIN candidate_games USING (game_id)
    UNION ALL SELECT 'box_team', count(*) FROM boxes ANTI JOIN clean_teams USING (team_id)
)
SELECT *, max(violations) OVER () = 0 AS published FROM counts
