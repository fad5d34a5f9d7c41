SELECT DISTINCT try_cast(regexp_extract(game_date_est, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE) AS game_date,
       nullif(game_id, '') AS game_id
FROM games
WHERE game_date IS NOT NULL AND NOT starts_with(game_date_est, '0000')
