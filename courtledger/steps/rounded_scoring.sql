SELECT player_id, mean_pts, round_even(mean_pts * 10, 0) / 10 + 0.0 AS pts
FROM (
    SELECT player_id,
           avg(coalesce(try_cast(regexp_extract(pts, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE), 0))
               AS mean_pts
    FROM game_details GROUP BY player_id
)
