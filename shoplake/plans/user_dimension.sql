-- Current user rows with age group as of the version's day and gender name.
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
uv_cur AS (
    SELECT * FROM uv
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC NULLS LAST, msg_offset DESC) = 1
),
u AS (
    SELECT key AS id, json_extract_string(data, '$.user_level') AS user_level,
           CAST(try_strptime(json_extract_string(data, '$.birthday'), '%Y-%m-%d') AS DATE) AS birthday,
           json_extract_string(data, '$.gender') AS gender, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS as_of
    FROM uv_cur
),
aged AS (
    SELECT *, CASE WHEN birthday IS NULL THEN NULL
                   ELSE year(as_of) - year(birthday)
                        - CASE WHEN strftime(as_of, '%m%d') < strftime(birthday, '%m%d') THEN 1 ELSE 0 END END AS age
    FROM u
)
SELECT id, user_level, birthday, gender,
       CASE WHEN age < 20 THEN '20-' WHEN age > 30 THEN '30+' END AS age_group,
       CASE WHEN gender = 'M' THEN 'man' ELSE 'female' END AS gender_name
FROM aged
