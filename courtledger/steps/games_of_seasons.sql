-- uses: game_basics
FROM game_basics WHERE season IN ('2020', '2021')
