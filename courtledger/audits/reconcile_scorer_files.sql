-- uses: parse_box_score_csv, player_game_stats, normalize_box_scores
WITH sent AS (
    SELECT file_id, line_no, game_id, player_id, mins <> 'None' AS played, unnest(names) AS name, unnest(texts) AS text,
           generate_subscripts(names, 1) AS place
    FROM (
        SELECT *, [UNPACK(alias(COLUMNS(* EXCLUDE (file_id, line_no))))] AS names,
               [UNPACK(COLUMNS(* EXCLUDE (file_id, line_no)))] AS texts
        FROM (
            SELECT * EXCLUDE (verdict, team_abbreviation, team_city, player_name, nickname, comment_text)
            FROM parse_box_score_csv WHERE verdict = 'loaded'
        )
    )
), converted AS (
    SELECT *, CASE WHEN place > 4 AND NOT played THEN NULL
                   WHEN text = 'None' AND (name IN ('start_position', 'plus_minus') OR name LIKE '%pct') THEN NULL
                   WHEN name LIKE '%pct' THEN format('{:,.3f}', round_even(coalesce(try_cast(regexp_extract(text,
                       '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE), 0) * 1000, 0) / 1000 + 0.0)
                   ELSE text END AS value
    FROM sent
), compared AS (
    SELECT file_id, line_no, game_id, player_id, bool_or(kept IS NOT NULL) AS published,
           coalesce(list(name ORDER BY place) FILTER (kept IS NOT NULL AND value IS DISTINCT FROM kept[place]), [])
               AS differing_columns
    FROM converted
    LEFT JOIN (SELECT game_id, player_id, [UNPACK(COLUMNS(*))] AS kept FROM player_game_stats)
    USING (game_id, player_id)
    GROUP BY ALL
)
SELECT file_id, line_no, game_id, player_id,
       CASE WHEN published THEN if(len(differing_columns) = 0, 'same', 'differs')
            WHEN (game_id, player_id) IN (SELECT (game_id, player_id) FROM normalize_box_scores) THEN 'withheld'
            ELSE 'new' END AS outcome,
       differing_columns
FROM compared
