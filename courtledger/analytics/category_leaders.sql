-- uses: season_stats, player_basics
WITH entries AS (
    FROM (SELECT season, season_type, player_id, team_id, pts, ast, oreb, dreb, stl, blk,
                 if(fga >= 1, replace(fg_pct, ',', '')::DOUBLE, NULL) AS fg_pct,
                 if(fg3a >= 1, replace(fg3_pct, ',', '')::DOUBLE, NULL) AS fg3_pct,
                 if(fta >= 1, replace(ft_pct, ',', '')::DOUBLE, NULL) AS ft_pct
          FROM season_stats WHERE season IS NOT NULL)
    UNPIVOT (stat_value FOR category IN (pts, ast, oreb, dreb, stl, blk, fg_pct, fg3_pct, ft_pct))
)
SELECT season, season_type, category,
       (row_number() OVER (PARTITION BY season, season_type, category
                           ORDER BY stat_value DESC, player_id, team_id))::INT AS place,
       player_id, team_id, first_name, last_name, stat_value
FROM entries JOIN player_basics USING (player_id)
QUALIFY place <= 10
