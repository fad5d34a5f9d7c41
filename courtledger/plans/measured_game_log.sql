-- uses: player_game_stats, game_basics
-- The clean box scores with their measures as numbers, and the columns of their game.
SELECT *
FROM (
    SELECT game_id, team_id, player_id, start_position, mins AS clock, mins IS NOT NULL AS played,
           coalesce(try_cast(regexp_extract(COLUMNS(* EXCLUDE (game_id, team_id, player_id, start_position)),
                                            '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE), 0)
    FROM player_game_stats
)
JOIN game_basics USING (game_id)
