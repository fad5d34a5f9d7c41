-- uses: staged_box_score_arrivals
-- The 24 columns of every staged line, with its percentages at three decimals, and its arrival time.
SELECT * EXCLUDE (team_abbreviation, team_city, player_name, nickname, comment_text, fits, ratios)
         REPLACE (ratios[1] AS fg_pct, ratios[2] AS fg3_pct, ratios[3] AS ft_pct)
FROM (
    SELECT *, list_transform([fg_pct, fg3_pct, ft_pct], lambda v: CASE WHEN v <> 'None' THEN format('{:,.3f}',
                  round_even(coalesce(try_cast(regexp_extract(v,
                      '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE), 0)
                             * 1000, 0) / 1000 + 0.0) END) AS ratios
    FROM staged_box_score_arrivals
    WHERE fits
)
