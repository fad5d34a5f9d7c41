-- uses: own_side_game_log
WITH sides AS (
    SELECT game_id, season, season_type, team_id, sum(pts) AS pts, sum(oreb) AS oreb, sum(dreb) AS dreb,
           sum(fga - oreb + tos + 0.44 * fta) AS possessions
    FROM own_side_game_log GROUP BY game_id, season, season_type, team_id
)
SELECT own.season, own.season_type, own.team_id, count(*) AS games, avg(own.possessions) AS pace,
       100 * sum(own.pts) / nullif(sum(own.possessions), 0) AS off_rating,
       100 * sum(other.pts) / nullif(sum(other.possessions), 0) AS def_rating,
       sum(own.oreb) / nullif(sum(own.oreb + other.dreb), 0) AS oreb_share
FROM sides own JOIN sides other ON own.game_id = other.game_id AND own.team_id <> other.team_id
GROUP BY ALL
