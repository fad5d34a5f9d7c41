-- uses: own_side_game_log
SELECT team_id, lineup, count(*) AS games, count(*) FILTER (margin > 0) AS wins, min(game_date_est) AS first_date,
       max(game_date_est) AS last_date
FROM (
    SELECT team_id, game_date_est, margin, string_agg(player_id, ',' ORDER BY player_id) AS lineup
    FROM own_side_game_log
    WHERE start_position IS NOT NULL
    GROUP BY game_id, team_id, game_date_est, margin
    HAVING count(*) = 5
)
GROUP BY team_id, lineup
