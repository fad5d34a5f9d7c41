-- uses: season_game_preview, measured_game_log, made_exceeds_attempted, game_basics, scoring_leaderboard
SELECT section, game_id, player_id, team_id, season, season_type, place, figure::DOUBLE AS figure
FROM (
    SELECT 'season_games' AS section, game_id, season, season_type, pts_home AS figure FROM season_game_preview
    UNION ALL BY NAME
    (SELECT 'box_scores' AS section, game_id, player_id, team_id, pts AS figure
     FROM measured_game_log ORDER BY game_id, player_id LIMIT 10)
    UNION ALL BY NAME
    SELECT 'impossible' AS section, game_id, player_id, team_id, pts AS figure
    FROM measured_game_log SEMI JOIN made_exceeds_attempted USING (game_id, player_id)
    UNION ALL BY NAME
    (SELECT 'repeated_games' AS section, game_id, count(*) AS figure
     FROM game_basics GROUP BY game_id ORDER BY figure DESC, game_id LIMIT 5)
    UNION ALL BY NAME
    SELECT 'duplicate_keys' AS section, count(*) AS figure
    FROM (SELECT game_id FROM measured_game_log GROUP BY game_id, player_id HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'leaderboard' AS section, player_id, team_id, season, season_type, place, pts AS figure
    FROM scoring_leaderboard
)
