-- uses: own_side_game_log
SELECT player_id, season, season_type, split_name, count(*) AS games, avg(pts) AS pts, avg(reb) AS reb,
       avg(ast) AS ast, avg(plus_minus) AS plus_minus
FROM (
    SELECT *, unnest([if(at_home, 'home', 'away'), if(start_position IS NULL, 'bench', 'starter'),
                      CASE sign(margin) WHEN 1 THEN 'win' WHEN -1 THEN 'loss' END]) AS split_name
    FROM own_side_game_log WHERE played
)
WHERE split_name IS NOT NULL
GROUP BY player_id, season, season_type, split_name
