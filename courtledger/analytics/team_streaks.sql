-- uses: decided_sides
WITH results AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date_est, game_id) AS game_no,
           row_number() OVER (PARTITION BY team_id, won ORDER BY game_date_est, game_id) AS result_no
    FROM decided_sides
), runs AS (
    SELECT team_id, won, count(*) AS n, min(game_date_est) AS started, min(game_no) AS first_no
    FROM results GROUP BY team_id, won, game_no - result_no
)
SELECT team_id, sum(n)::BIGINT AS games, max(if(won, n, 0)) AS longest_wins, max(if(won, 0, n)) AS longest_losses,
       first(started ORDER BY n DESC, first_no) FILTER (won) AS best_run_start,
       arg_max(if(won, n, -n), first_no) AS current_run
FROM runs
GROUP BY team_id
