-- uses: game_sides
SELECT *, margin > 0 AS won FROM game_sides WHERE team_id <> opponent_id AND margin <> 0
