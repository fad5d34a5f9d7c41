-- uses: season_stats
SELECT player_id, season, season_type, team_id, fgm, fga, fg3m, fg3a, ftm, fta, fg_pct, fg3_pct, ft_pct
FROM season_stats
