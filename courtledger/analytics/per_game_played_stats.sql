-- uses: measured_game_log
SELECT player_id, season, season_type, count(*) AS games_listed, count(*) FILTER (played) AS games_played,
       count(start_position) FILTER (played) AS games_started,
       avg(mins + if(regexp_full_match(clock, '\d+:\d\d'), try_cast(clock[-2:] AS DOUBLE) / 60, 0))
           FILTER (played) AS mins,
       avg(pts) FILTER (played) AS pts, avg(reb) FILTER (played) AS reb, avg(ast) FILTER (played) AS ast,
       100 * sum(fgm) / nullif(sum(fga), 0) AS fg_pct, 100 * sum(fg3m) / nullif(sum(fg3a), 0) AS fg3_pct,
       100 * sum(ftm) / nullif(sum(fta), 0) AS ft_pct,
       count(*) FILTER (len(list_filter([pts, reb, ast, stl, blk], lambda n: n >= 10)) >= 2) AS double_doubles
FROM measured_game_log
GROUP BY player_id, season, season_type
