-- uses: profile_cells
WITH findings AS (
    SELECT response_id, count(*) AS fields,
           bool_or(NOT blank AND (cell_type IN ('boolean', 'nested') OR (
               header IN ('FROM_YEAR', 'TO_YEAR') AND NOT regexp_full_match(cell_text, '[0-9]{1,4}')))) AS bad,
           bool_or(length(cell_text) > CASE header WHEN 'BIRTHDATE' THEN 128 ELSE 64 END) AS overlong
    FROM profile_cells GROUP BY response_id
)
SELECT response_id, player_id,
       CASE WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document, '$.resultSets[0].headers') IS DISTINCT FROM 'ARRAY'
              OR json_type(document, '$.resultSets[0].rowSet[0]') IS DISTINCT FROM 'ARRAY' THEN 'no_row'
            WHEN fields IS DISTINCT FROM 15 THEN 'missing_field'
            WHEN bad THEN 'bad_value'
            WHEN overlong THEN 'too_long'
            ELSE 'usable' END AS verdict
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM player_payloads)
LEFT JOIN findings USING (response_id)
