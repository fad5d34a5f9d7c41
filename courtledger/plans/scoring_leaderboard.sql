-- uses: season_stats
SELECT (row_number() OVER (ORDER BY pts DESC, player_id, season, season_type, team_id))::INT AS place, *
FROM season_stats
WHERE season IN ('2020', '2021')
QUALIFY place <= 20
