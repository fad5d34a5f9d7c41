-- uses: player_basics, season_stats
WITH careers AS (
    SELECT player_id,
           list(struct_pack(season, season_type, team_id, abbreviation, mins, pts, ast, fg_pct)
                ORDER BY season NULLS FIRST, season_type NULLS FIRST, team_id) AS lines
    FROM season_stats GROUP BY player_id
)
SELECT player_id, first_name, last_name, "position", status, coalesce(len(lines), 0)::INT AS line_count,
       coalesce(lines, []) AS season_lines
FROM player_basics LEFT JOIN careers USING (player_id)
