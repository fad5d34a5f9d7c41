-- uses: player_feed_verdicts
WITH tries AS (
    SELECT player_id, count(*) AS attempts, bool_or(verdict = 'usable') AS fetched,
           last(verdict ORDER BY fetched_at, response_id) AS last_verdict, max(fetched_at) AS last_fetched_at
    FROM player_feed_verdicts JOIN player_payloads USING (response_id, player_id)
    GROUP BY player_id
)
SELECT player_id, listings, coalesce(attempts, 0) AS attempts, coalesce(last_verdict, 'never_fetched') AS last_verdict,
       last_fetched_at
FROM (SELECT player_id, count(*) AS listings FROM player_ids WHERE player_id <> '' GROUP BY player_id)
LEFT JOIN tries USING (player_id)
WHERE fetched IS NOT TRUE
