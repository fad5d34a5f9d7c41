-- uses: measured_game_log, player_basics
SELECT draft_round, "position", status, count(*) AS players, coalesce(sum(n), 0)::BIGINT AS games,
       sum(pts) / sum(n) AS pts_per_game, sum(mins) / sum(n) AS mins_per_game,
       avg(coalesce(try_cast(experience AS DOUBLE), 0)) AS mean_experience
FROM player_basics
LEFT JOIN (SELECT player_id, count(*) AS n, sum(pts) AS pts, sum(mins) AS mins
           FROM measured_game_log WHERE played GROUP BY player_id) USING (player_id)
GROUP BY CUBE (draft_round, "position", status)
HAVING count(*) > 0
