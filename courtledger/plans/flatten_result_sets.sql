WITH documents AS (
    SELECT response_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM player_payloads
), sets AS (
    SELECT response_id, generate_subscripts(found, 1) - 1 AS set_no, unnest(found) AS result_set
    FROM (SELECT response_id, json_extract(document, '$.resultSets[*]') AS found FROM documents)
), set_rows AS (
    SELECT response_id, set_no, json_extract(result_set, '$.name') AS name,
           json_extract(result_set, '$.headers[*]') AS headers,
           generate_subscripts(found, 1) - 1 AS row_no, unnest(found) AS set_row
    FROM (SELECT *, json_extract(result_set, '$.rowSet[*]') AS found FROM sets)
), pairs AS (
    SELECT response_id, set_no, row_no, name, headers[at_index] AS label, cells[at_index] AS cell, at_index
    FROM (SELECT *, unnest(range(1, least(len(headers), len(cells)) + 1)) AS at_index
          FROM (SELECT *, json_extract(set_row, '$[*]') AS cells FROM set_rows))
)
SELECT response_id, set_no::INT AS set_no, row_no::INT AS row_no, json_extract_string(label, '$') AS header,
       CASE WHEN json_type(name) = 'VARCHAR' THEN json_extract_string(name, '$') END AS set_name,
       CASE coalesce(json_type(cell), 'NULL')
           WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'ARRAY' THEN 'nested' WHEN 'OBJECT' THEN 'nested' ELSE 'number' END AS cell_type,
       CASE WHEN cell_type NOT IN ('null', 'nested') THEN json_extract_string(cell, '$') END AS cell_text
FROM pairs
WHERE json_type(label) = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY response_id, set_no, row_no, header ORDER BY at_index DESC) = 1
