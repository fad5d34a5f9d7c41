-- uses: profile_cells, player_feed_verdicts
WITH profiles AS (
    SELECT response_id,
           map_from_entries(list((header, CASE WHEN blank THEN 'None' ELSE replace(cell_text, chr(39), ' ') END))) AS p
    FROM profile_cells GROUP BY response_id
)
SELECT p['PERSON_ID'] AS player_id, p['FIRST_NAME'] AS first_name, p['LAST_NAME'] AS last_name,
       p['JERSEY'] AS jersey, p['BIRTHDATE'] AS birthdate, p['SCHOOL'] AS school, p['COUNTRY'] AS country,
       p['HEIGHT'] AS height, p['WEIGHT'] AS weight, p['DRAFT_YEAR'] AS draft_year,
       p['DRAFT_ROUND'] AS draft_round, p['DRAFT_NUMBER'] AS draft_number, p['POSITION'] AS "position",
       coalesce(nullif(try_cast(p['TO_YEAR'] AS INT) - try_cast(p['FROM_YEAR'] AS INT), 0)::VARCHAR,
           'None') AS experience,
       CASE WHEN try_cast(p['TO_YEAR'] AS INT) = 2022 THEN 'active' ELSE 'retired' END AS status,
       response_id, fetched_at
FROM player_payloads asked
JOIN player_feed_verdicts USING (response_id)
JOIN profiles USING (response_id)
WHERE verdict = 'usable' AND asked.player_id IN (SELECT player_id FROM player_ids)
