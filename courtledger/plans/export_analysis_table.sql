-- uses: player_game_stats, game_basics, clean_teams, player_profile_history
WITH profiled AS (
    SELECT line.*, game.* EXCLUDE (game_id), abbreviation, position, height, weight, birthdate,
           (team_id = home_team_id) <> (team_id = visitor_team_id) AS one_side
    FROM player_game_stats line JOIN game_basics game USING (game_id) JOIN clean_teams USING (team_id)
    JOIN player_profile_history USING (player_id)
    WHERE version_no = 1 OR valid_from <= game_date_est
    QUALIFY version_no = max(version_no) OVER (PARTITION BY game_id, player_id)
)
SELECT game_id, player_id, team_id, abbreviation, game_date_est, season, season_type,
       CASE WHEN one_side THEN if(team_id = home_team_id, visitor_team_id, home_team_id) END AS opponent_id,
       CASE WHEN one_side THEN team_id = home_team_id END AS at_home,
       start_position, nullif(position, 'None') AS position,
       CASE WHEN regexp_full_match(height, '\d-\d\d?') THEN 12 * height[1]::INT + height[3:]::INT END AS height_inches,
       try_cast(regexp_extract(weight, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE) AS weight,
       CASE WHEN NOT starts_with(birthdate, '0000') THEN
           game_date_est - try_cast(regexp_extract(birthdate, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE)
       END::INT AS age_days,
       try_cast(regexp_extract(COLUMNS('^(mins|f(g|g3|t)[ma]|[od]?reb|ast|stl|blk|tos|pf|pts|plus_minus)$'),
                               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE)
FROM profiled
