WITH records AS (
    SELECT file_id, line_no,
           regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))+') AS well_quoted,
           list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM box_score_csv
    WHERE line_no <> 1 AND line_text <> ''
), judged AS (
    SELECT file_id, line_no,
           CASE WHEN NOT well_quoted THEN 'bad_quotes'
                WHEN len(fields) > 29 THEN 'too_many_fields'
                WHEN len(list_filter(fields, lambda f, n: length(f) >
                         CASE WHEN n = 9 THEN 256 WHEN n < 9 OR n IN (13, 16, 19) THEN 64 ELSE 8 END)) > 0
                             THEN 'too_long'
                ELSE 'loaded' END AS verdict,
           list_transform(range(1, 30), lambda n:
               coalesce(nullif(replace(fields[n], chr(39), ' '), ''), 'None')) AS staged
    FROM records
)
SELECT file_id, line_no, verdict, f[1] AS game_id, f[2] AS team_id, f[3] AS team_abbreviation, f[4] AS team_city,
       f[5] AS player_id, f[6] AS player_name, f[7] AS nickname, f[8] AS start_position, f[9] AS comment_text,
       f[10] AS mins, f[11] AS fgm, f[12] AS fga, f[13] AS fg_pct, f[14] AS fg3m, f[15] AS fg3a, f[16] AS fg3_pct,
       f[17] AS ftm, f[18] AS fta, f[19] AS ft_pct, f[20] AS oreb, f[21] AS dreb, f[22] AS reb, f[23] AS ast,
       f[24] AS stl, f[25] AS blk, f[26] AS tos, f[27] AS pf, f[28] AS pts, f[29] AS plus_minus
FROM (SELECT *, CASE WHEN verdict = 'loaded' THEN staged END AS f FROM judged)
