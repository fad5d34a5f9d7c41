-- uses: typed_headers
SELECT game_id, game_date AS game_date_est, home_team_id, visitor_team_id, pts_home, pts_away, home_team_wins,
       phase.season, phase.season_type
FROM typed_headers LEFT JOIN seasons phase ON phase.season_start <= game_date AND game_date <= phase.season_end
WHERE unreadable IS NULL
