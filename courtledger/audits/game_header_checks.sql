-- uses: game_basics, stage_games
SELECT DISTINCT game_id, problem, game_date_est
FROM (
    SELECT g.game_id, g.game_date_est, unnest([
        if(g.pts_home + g.pts_away::BIGINT IS NOT NULL AND g.home_team_wins <> if(g.pts_home > g.pts_away, '1', '0'),
           'winner_flag', NULL),
        if(g.pts_home = g.pts_away, 'tie', NULL),
        if((g.pts_home IS NULL) <> (g.pts_away IS NULL), 'one_score', NULL),
        if(g.home_team_id = g.visitor_team_id, 'same_team', NULL),
        if(h.team_id_home <> h.home_team_id OR h.team_id_away <> h.visitor_team_id, 'side_ids', NULL),
        if(h.season <> g.season, 'season_label', NULL)]) AS problem
    FROM game_basics g JOIN stage_games h USING (game_id)
)
WHERE problem IS NOT NULL
