-- uses: player_records
WITH fetches AS (
    SELECT *, [*COLUMNS(* EXCLUDE (response_id, fetched_at))] AS texts
    FROM player_records
    QUALIFY response_id = max(response_id) OVER (PARTITION BY player_id, fetched_at)
), openings AS (
    FROM fetches QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY player_id ORDER BY fetched_at)
)
SELECT * EXCLUDE (response_id, fetched_at, texts), (row_number() OVER history)::INT AS version_no,
       fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY player_id ORDER BY fetched_at)
