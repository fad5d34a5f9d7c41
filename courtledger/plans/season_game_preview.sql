-- uses: game_basics
FROM game_basics WHERE season = '2020' ORDER BY game_id LIMIT 10
