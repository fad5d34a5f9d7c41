-- uses: player_game_stats
SELECT * EXCLUDE (n)
FROM (
    SELECT *, list_transform([fgm, fga, fg3m, fg3a, ftm, fta], lambda v:
                  CASE WHEN v IS NOT NULL
                      THEN coalesce(try_cast(regexp_extract(v, '^ *[+-]?\d+') AS BIGINT), 0) END) AS n
    FROM player_game_stats
)
WHERE n[1] > n[2] OR n[3] > n[4] OR n[5] > n[6]
