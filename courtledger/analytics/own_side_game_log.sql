-- uses: measured_game_log
-- The box scores whose team is exactly one side of their game, with that side's margin.
SELECT *, team_id = home_team_id AS at_home, (pts_home::BIGINT - pts_away) * if(at_home, 1, -1) AS margin
FROM measured_game_log
WHERE (team_id = home_team_id) <> (team_id = visitor_team_id)
