-- uses: game_days
SELECT game_date, season, season_type, games,
       CASE count(season) OVER (PARTITION BY game_date) WHEN 0 THEN 'gap' WHEN 1 THEN 'single'
           ELSE 'overlap' END AS coverage
FROM (SELECT game_date, count(game_id) AS games FROM game_days GROUP BY game_date)
LEFT JOIN seasons ON season_start <= game_date AND game_date <= season_end
