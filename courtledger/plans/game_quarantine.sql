-- uses: typed_headers, candidate_games, game_basics
SELECT game_id, reason, count(*) AS raw_rows
FROM (
    SELECT game_id,
           CASE WHEN unreadable IS NOT NULL THEN unreadable
                WHEN game_id IN (SELECT game_id FROM candidate_games GROUP BY 1 HAVING count(*) > 1)
                    THEN 'duplicate_key'
                WHEN game_id NOT IN (SELECT game_id FROM game_basics) THEN 'unknown_team' END AS reason
    FROM typed_headers
)
WHERE reason IS NOT NULL
GROUP BY ALL
