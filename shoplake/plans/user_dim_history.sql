-- States of each user with their periods of validity.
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
),
uv AS (
    SELECT msg_partition, msg_offset, ts, TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS key, data
    FROM e
    WHERE db_name = 'shopdb' AND table_name = 'user_info' AND type IN ('insert', 'update', 'bootstrap-insert')
      AND json_type(data) = 'OBJECT' AND json_array_length(json_keys(data)) > 0
      AND TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) IS NOT NULL
),
typed AS (
    SELECT key AS id, ts, json_extract_string(data, '$.user_level') AS user_level, json_extract_string(data, '$.gender') AS gender,
           CAST(try_strptime(json_extract_string(data, '$.birthday'), '%Y-%m-%d') AS DATE) AS birthday
    FROM uv WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY msg_offset DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER w = 1 OR user_level IS DISTINCT FROM lag(user_level) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
              OR birthday IS DISTINCT FROM lag(birthday) OVER w AS changed
    FROM typed WINDOW w AS (PARTITION BY id ORDER BY ts)
)
SELECT id, user_level, gender, birthday, make_timestamp(ts * 1000000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY id ORDER BY ts) * 1000000) AS valid_to,
       lead(ts) OVER (PARTITION BY id ORDER BY ts) IS NULL AS is_current
FROM compared WHERE changed
