-- Changed rows and messages per UTC day, table and change type of the batched feed.
WITH msgs AS (
    SELECT DISTINCT msg_partition, msg_offset, value FROM canal_batches
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
m AS (
    SELECT msg_partition, msg_offset, json_extract_string(value, '$.table') AS table_name,
           json_extract_string(value, '$.type') AS op, json_extract(value, '$.data') AS data,
           CASE json_type(value, '$.es') WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(value, '$.es') AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(value, '$.es') AS BIGINT) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(value, '$.es'), '[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.es') AS BIGINT) END END AS es
    FROM msgs
),
r AS (
    SELECT m.*, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos
    FROM m WHERE table_name IS NOT NULL AND json_type(data) = 'ARRAY'
),
rows AS (
    SELECT msg_partition, msg_offset, CAST(pos AS INTEGER) AS pos, 'DW_' || upper(table_name) AS topic,
           table_name || '_' || json_extract_string(json_extract(data, '$[' || pos || ']'), '$.id') AS msg_key,
           op, CAST(json_extract(data, '$[' || pos || ']') AS VARCHAR) AS row, table_name, es
    FROM r
)
SELECT DATE '1970-01-01' + CAST(floor(es / 86400000) AS INTEGER) AS dt, table_name, op,
       count(*) AS changed_rows, count(DISTINCT (msg_partition, msg_offset)) AS messages
FROM rows GROUP BY ALL
