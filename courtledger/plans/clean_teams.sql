-- uses: loaded_teams
SELECT * EXCLUDE (league_id) REPLACE (nullif(arena_capacity, '') AS arena_capacity) FROM loaded_teams
