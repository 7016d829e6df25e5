-- Whether each current order is its user's first.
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
ov AS (
    SELECT msg_partition, msg_offset, ts, TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS key, data
    FROM e
    WHERE db_name = 'shopdb' AND table_name = 'order_info' AND type IN ('insert', 'update', 'bootstrap-insert')
      AND json_type(data) = 'OBJECT' AND json_array_length(json_keys(data)) > 0
      AND TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) IS NOT NULL
),
ov_cur AS (
    SELECT * FROM ov
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC NULLS LAST, msg_offset DESC) = 1
),
ov_typed AS (
    SELECT msg_partition, msg_offset, ts, key AS id,
           TRY_CAST(json_extract_string(data, '$.province_id') AS BIGINT) AS province_id,
           json_extract_string(data, '$.order_status') AS order_status,
           TRY_CAST(json_extract_string(data, '$.user_id') AS BIGINT) AS user_id,
           TRY_CAST(json_extract_string(data, '$.final_total_amount') AS DECIMAL(18,2)) AS final_total_amount,
           TRY_CAST(json_extract_string(data, '$.benefit_reduce_amount') AS DECIMAL(18,2)) AS benefit_reduce_amount,
           TRY_CAST(json_extract_string(data, '$.original_total_amount') AS DECIMAL(18,2)) AS original_total_amount,
           TRY_CAST(json_extract_string(data, '$.feight_fee') AS DECIMAL(18,2)) AS feight_fee,
           try_strptime(json_extract_string(data, '$.expire_time'), '%Y-%m-%d %H:%M:%S') AS expire_time,
           try_strptime(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
           try_strptime(json_extract_string(data, '$.operate_time'), '%Y-%m-%d %H:%M:%S') AS operate_time
    FROM ov
),
orders AS (
    SELECT * FROM ov_typed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, msg_offset DESC) = 1
),
firsts AS (
    SELECT user_id, id AS first_order_id, create_time AS first_create_time FROM orders
    WHERE user_id IS NOT NULL AND create_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1
),
flagged AS (
    SELECT o.*, CASE WHEN o.user_id IS NULL OR o.create_time IS NULL THEN NULL
                     WHEN o.id = f.first_order_id THEN '1' ELSE '0' END AS if_first_order
    FROM orders o LEFT JOIN firsts f USING (user_id)
)
SELECT id, user_id, create_time, if_first_order FROM flagged
