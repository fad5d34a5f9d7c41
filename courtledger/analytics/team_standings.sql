-- uses: decided_sides, clean_teams
SELECT *, (rank() OVER (PARTITION BY season, season_type ORDER BY win_share DESC))::INT AS place
FROM (
    SELECT season, season_type, team_id, abbreviation, count(*) FILTER (won) AS wins, count(*)
        FILTER (NOT won) AS losses,
           count(*) FILTER (won AND side = 'home') AS home_wins, wins / count(*) AS win_share,
               avg(margin) AS mean_margin
    FROM decided_sides JOIN clean_teams USING (team_id)
    GROUP BY season, season_type, team_id, abbreviation
)
