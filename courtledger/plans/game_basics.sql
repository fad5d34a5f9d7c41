-- uses: candidate_games, clean_teams
SELECT * REPLACE (round(try_cast(regexp_extract(pts_home, '[^.]*(\.\d)?') AS DECIMAL(11, 1)))::INT AS pts_home,
                  round(try_cast(regexp_extract(pts_away, '[^.]*(\.\d)?') AS DECIMAL(11, 1)))::INT AS pts_away)
FROM (SELECT * FROM candidate_games QUALIFY count(*) OVER (PARTITION BY game_id) = 1)
WHERE home_team_id IN (SELECT team_id FROM clean_teams) AND visitor_team_id IN (SELECT team_id FROM clean_teams)
