-- uses: season_stats
SELECT * EXCLUDE (abbreviation, fg_pct, fg3_pct, ft_pct) FROM season_stats
