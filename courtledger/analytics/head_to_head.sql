-- uses: decided_sides
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS games, count(*) FILTER (won) AS wins_a,
       count(*) FILTER (NOT won) AS wins_b, avg(margin) AS mean_margin_a, max(game_date_est) AS last_date,
       last(if(won, team_id, opponent_id) ORDER BY game_date_est, game_id) AS last_winner
FROM decided_sides
WHERE team_id < opponent_id
GROUP BY team_id, opponent_id
