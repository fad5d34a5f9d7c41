-- Every box-score line, staged, with its arrival time and whether it fits the widths.
SELECT coalesce(nullif(replace(COLUMNS(* EXCLUDE (landed_at)), chr(39), ' '), ''), 'None'),
       landed_at,
       coalesce(length(comment_text), 0) <= 256
       AND len(list_filter([game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname,
                            start_position, fg_pct, fg3_pct, ft_pct], lambda v: length(v) > 64)) = 0
       AND len(list_filter([mins, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tos, pf, pts,
                            plus_minus], lambda v: length(v) > 8)) = 0 AS fits
FROM game_details
