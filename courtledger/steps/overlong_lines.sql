SELECT * EXCLUDE (landed_at)
FROM game_details
WHERE length(comment_text) > 256
   OR len(list_filter([game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname,
                       start_position, fg_pct, fg3_pct, ft_pct], lambda v: length(v) > 64)) > 0
   OR len(list_filter([mins, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tos, pf, pts,
                       plus_minus], lambda v: length(v) > 8)) > 0
