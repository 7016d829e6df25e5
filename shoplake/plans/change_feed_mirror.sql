-- The current rows of every captured table.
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
           CASE json_type(value, '$.ts') WHEN 'VARCHAR' THEN NULL ELSE 1 END AS whole_ts,
           json_extract(value, '$.data') AS data,
           json_extract(value, '$.old') AS old
    FROM env
),
states AS (
    SELECT *, CASE WHEN whole_ts = 1 THEN ts END AS changed_at,
           CASE table_name WHEN 'base_trademark' THEN json_extract_string(data, '$.tm_id') WHEN 'dag' THEN json_extract_string(data, '$.dag_id')
                           WHEN 'task_instance' THEN json_extract_string(data, '$.task_id') ELSE json_extract_string(data, '$.id') END AS row_key
    FROM e
    WHERE db_name IS NOT NULL AND table_name IS NOT NULL AND json_type(data) = 'OBJECT' AND type IN ('insert', 'update', 'delete', 'bootstrap-insert')
),
last AS (
    SELECT * FROM states WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY db_name, table_name, row_key ORDER BY changed_at DESC NULLS LAST, msg_offset DESC, msg_partition DESC) = 1
)
SELECT db_name, table_name, row_key, changed_at AS ts, CAST(data AS VARCHAR) AS "row" FROM last WHERE type <> 'delete'
