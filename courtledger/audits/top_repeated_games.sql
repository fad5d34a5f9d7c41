SELECT (row_number() OVER (ORDER BY count(*) DESC, game_id))::INT AS place, game_id, count(*) AS dup
FROM games
WHERE game_id <> ''
GROUP BY game_id
QUALIFY place <= 5
