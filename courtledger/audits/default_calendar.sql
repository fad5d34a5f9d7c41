-- uses: built_in_calendar, game_days
SELECT season, season_type, season_start, season_end, count(DISTINCT game_id) AS games,
       count(DISTINCT game_id) FILTER (phases > 1) AS shared_games
FROM (
    SELECT *, count(*) OVER (PARTITION BY game_date, game_id) AS phases
    FROM built_in_calendar LEFT JOIN game_days ON season_start <= game_date AND game_date <= season_end
)
GROUP BY ALL
