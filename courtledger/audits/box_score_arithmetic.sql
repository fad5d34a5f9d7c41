-- uses: measured_game_log, player_game_stats
WITH lines AS (
    SELECT n.*, t.fg_pct AS fg_text, t.fg3_pct AS fg3_text, t.ft_pct AS ft_text
    FROM measured_game_log n JOIN player_game_stats t USING (game_id, player_id)
    WHERE played
), checks(game_id, player_id, check_name, stated, expected) AS (
    SELECT game_id, player_id, 'pts', pts, 2 * fgm + fg3m + ftm FROM lines
    UNION ALL SELECT game_id, player_id, 'reb', reb, oreb + dreb FROM lines
    UNION ALL SELECT game_id, player_id, 'fg_pct', fg_pct, fgm / fga FROM lines WHERE fg_text IS NOT NULL AND fga > 0
    UNION ALL SELECT game_id, player_id, 'fg3_pct', fg3_pct, fg3m / fg3a FROM lines WHERE fg3_text IS NOT NULL
        AND fg3a > 0
    UNION ALL SELECT game_id, player_id, 'ft_pct', ft_pct, ftm / fta FROM lines WHERE ft_text IS NOT NULL AND fta > 0
)
FROM checks WHERE abs(stated - expected) > 0.00051
