-- uses: measured_game_log
WITH listings AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date_est, game_id) AS career_no,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date_est, game_id) AS team_no
    FROM measured_game_log
)
SELECT player_id, (row_number() OVER career)::INT AS stint_no, team_id, min(game_date_est) AS first_date,
       max(game_date_est) AS last_date, count(*) AS games, lag(team_id) OVER career AS previous_team_id
FROM listings
GROUP BY player_id, team_id, career_no - team_no
WINDOW career AS (PARTITION BY player_id ORDER BY min(career_no))
