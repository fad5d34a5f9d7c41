-- uses: raw_value_counts
SELECT column_name, text, occurrences,
       replace(text, chr(39), ' ') AS reading
FROM raw_value_counts
WHERE table_name = 'game_details' AND column_name IN ('team_city', 'player_name', 'nickname', 'comment_text')
