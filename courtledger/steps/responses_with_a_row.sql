-- uses: player_feed_verdicts
FROM player_payloads
WHERE response_id IN (SELECT response_id FROM player_feed_verdicts WHERE verdict NOT IN ('not_json', 'no_row'))
