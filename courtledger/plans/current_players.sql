-- uses: player_records
SELECT * FROM player_records
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, response_id DESC) = 1
