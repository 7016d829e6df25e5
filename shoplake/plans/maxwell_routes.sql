-- Order and order-line changes routed to per-table topics.
WITH env AS (
    SELECT DISTINCT msg_partition, msg_offset, value FROM binlog_events
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
e AS (
    SELECT msg_partition, msg_offset,
           json_extract_string(value, '$.database') AS db_name,
           json_extract_string(value, '$.table') AS table_name,
           json_extract_string(value, '$.type') AS type,
           CASE json_type(value, '$.ts') WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(value, '$.ts'), '[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END END AS ts,
           json_extract(value, '$.data') AS data,
           json_extract(value, '$.old') AS old
    FROM env
)
SELECT msg_partition, msg_offset, 'ODS_T_' || upper(table_name) AS topic,
       table_name || '_' || json_extract_string(data, '$.id') AS msg_key, type AS op,
       CAST(data AS VARCHAR) AS row
FROM e
WHERE table_name IN ('order_info', 'order_detail')
  AND coalesce(type NOT IN ('bootstrap-start', 'bootstrap-complete'), true)
  AND json_type(data) = 'OBJECT' AND json_array_length(json_keys(data)) > 0
