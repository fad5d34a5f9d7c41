-- uses: current_players
SELECT * EXCLUDE (response_id, fetched_at) FROM current_players
