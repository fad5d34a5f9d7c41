SELECT * EXCLUDE (landed_at, n)
FROM (
    SELECT *, list_transform([fgm, fga, fg3m, fg3a, ftm, fta], lambda v: if(v IS NULL, NULL,
                  try_cast(coalesce(nullif(regexp_extract(v, '^ *[+-]?\d+'), ''), '0') AS BIGINT))) AS n
    FROM game_details
)
WHERE n[1] > n[2] OR n[3] > n[4] OR n[5] > n[6]
