-- uses: profile_cells, player_feed_verdicts
FROM profile_cells WHERE response_id IN (SELECT response_id FROM player_feed_verdicts WHERE verdict = 'usable')
