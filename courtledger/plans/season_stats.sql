-- uses: measured_game_log, clean_teams
WITH means AS (
    SELECT player_id, season, season_type, team_id,
           round_even(avg(COLUMNS('^(mins|pts|f(g|g3|t)[ma]|[od]reb|ast|stl|blk|tos|pf|plus_minus)$')) * 10,
               0) / 10 + 0.0
    FROM measured_game_log
    GROUP BY player_id, season, season_type, team_id
), shooting AS (
    SELECT *, list_transform([[fgm, fga], [fg3m, fg3a], [ftm, fta]], lambda shots:
                  format('{:,.1f}', round_even(shots[1] / coalesce(nullif(shots[2], 0), 1) * 100 * 10,
                      0) / 10 + 0.0)) AS shares
    FROM means
)
SELECT player_id, season, season_type, team_id, abbreviation, mins, pts, fgm, fga, shares[1] AS fg_pct, fg3m, fg3a,
       shares[2] AS fg3_pct, ftm, fta, shares[3] AS ft_pct, oreb, dreb, ast, stl, blk, tos, pf, plus_minus
FROM shooting JOIN clean_teams USING (team_id)
