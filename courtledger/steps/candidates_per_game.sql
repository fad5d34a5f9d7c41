-- uses: candidate_games
SELECT game_id, count() AS dup FROM candidate_games GROUP BY ALL
