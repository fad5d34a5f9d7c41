-- uses: loaded_teams
SELECT * EXCLUDE (league_id) FROM loaded_teams
