-- uses: flagged_versions, player_basics, game_basics, clean_teams
SELECT * EXCLUDE (corrected),
       CASE WHEN corrected THEN 'corrected'
            WHEN player_id NOT IN (SELECT player_id FROM player_basics) THEN 'unknown_player'
            WHEN count(*) OVER (PARTITION BY game_id, player_id, corrected) > 1 THEN 'duplicate_key'
            WHEN game_id NOT IN (SELECT game_id FROM game_basics) THEN 'unknown_game'
            WHEN team_id NOT IN (SELECT team_id FROM clean_teams) THEN 'unknown_team' END AS reason
FROM flagged_versions
