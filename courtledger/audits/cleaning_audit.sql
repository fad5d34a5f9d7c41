-- uses: stage_game_details, duplicate_box_score_keys, judged_box_scores, made_exceeds_attempted
SELECT (SELECT count(*) FROM game_details) AS raw_rows,
       (SELECT count(*) FROM stage_game_details) AS staged_rows,
       count(*) AS normalized_rows,
       (SELECT count(*) FROM duplicate_box_score_keys) AS duplicate_keys_before,
       (SELECT count(*) FROM duplicate_box_score_keys WHERE dup_after > 1) AS duplicate_keys_after,
       count(*) FILTER (reason = 'corrected') AS corrected_rows,
       count(*) FILTER (reason = 'unknown_player') AS orphan_rows,
       count(*) FILTER (reason = 'duplicate_key') AS conflict_rows,
       count(*) FILTER (reason IN ('unknown_game', 'unknown_team')) AS unreferenced_rows,
       count(*) FILTER (reason IS NULL) AS published_rows,
       (SELECT count(*) FROM made_exceeds_attempted) AS impossible_rows
FROM judged_box_scores
