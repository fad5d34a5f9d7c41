-- uses: flagged_versions, version_cells
WITH effects AS (
    SELECT *,
           (SELECT count(*) FROM flagged_versions v WHERE v.game_id = r.game_id
               AND v.player_id = r.player_id) AS key_rows,
           (SELECT count(*) FROM version_cells c
            WHERE c.game_id = r.game_id AND c.player_id = r.player_id AND c.column_name = lower(r.column_name)
              AND c.field_value IS NOT DISTINCT FROM r.bad_value) AS matched_rows,
           (SELECT count(*) FROM flagged_versions v
            WHERE v.game_id = r.game_id AND v.player_id = r.player_id AND NOT corrected) AS rows_left
    FROM (SELECT *, count(*) AS copies FROM corrections GROUP BY ALL) r
)
SELECT *, CASE WHEN matched_rows = 0 THEN 'no_match' WHEN rows_left = 0 THEN 'emptied'
               WHEN rows_left = 1 THEN 'resolved' ELSE 'unresolved' END AS outcome
FROM effects
