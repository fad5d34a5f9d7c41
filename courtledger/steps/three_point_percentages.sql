SELECT *, fg3m / coalesce(nullif(fg3a, 0), 1) * 100 AS fg3_pct
FROM (
    SELECT player_id, sum(coalesce(try_cast(
               regexp_extract(COLUMNS('^fg3[ma]$'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE), 0))
    FROM game_details GROUP BY player_id
)
