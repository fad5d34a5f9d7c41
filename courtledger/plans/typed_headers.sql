-- uses: staged_game_arrivals
-- Every staged header with its date, and the reason if it cannot be read.
SELECT *,
       CASE WHEN NOT starts_with(game_date_est, '0000')
            THEN try_cast(regexp_extract(game_date_est, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE) END AS game_date,
       CASE WHEN NOT fits THEN 'too_long'
            WHEN game_date IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(pts_home, 'None|[+-]?\d{1,9}(\.\d+)?')
              OR NOT regexp_full_match(pts_away, 'None|[+-]?\d{1,9}(\.\d+)?') THEN 'bad_score' END AS unreadable
FROM staged_game_arrivals
