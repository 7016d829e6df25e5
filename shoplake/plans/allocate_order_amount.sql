-- Each order's final amount split over its lines to the cent.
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
dv AS (
    SELECT msg_partition, msg_offset, ts, TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS key, data
    FROM e
    WHERE db_name = 'shopdb' AND table_name = 'order_detail' AND type IN ('insert', 'update', 'bootstrap-insert')
      AND json_type(data) = 'OBJECT' AND json_array_length(json_keys(data)) > 0
      AND TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) IS NOT NULL
),
dv_cur AS (
    SELECT * FROM dv
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC NULLS LAST, msg_offset DESC) = 1
),
details AS (
    SELECT key AS id,
           TRY_CAST(json_extract_string(data, '$.order_id') AS BIGINT) AS order_id,
           TRY_CAST(json_extract_string(data, '$.sku_id') AS BIGINT) AS sku_id,
           TRY_CAST(json_extract_string(data, '$.order_price') AS DECIMAL(18,2)) AS order_price,
           TRY_CAST(json_extract_string(data, '$.sku_num') AS BIGINT) AS sku_num,
           json_extract_string(data, '$.sku_name') AS sku_name,
           try_strptime(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS create_time
    FROM dv_cur
),
lines AS (
    SELECT d.id AS order_detail_id, d.order_id,
           CAST(o.final_total_amount * 100 AS HUGEINT) AS total,
           CAST(coalesce(d.order_price * 100 * d.sku_num, 0) AS HUGEINT) AS value
    FROM details d JOIN orders o ON d.order_id = o.id
),
w AS (
    SELECT *, sum(value) OVER (PARTITION BY order_id) AS s, max(order_detail_id) OVER (PARTITION BY order_id) AS last
    FROM lines
),
sh AS (
    SELECT *, CASE WHEN order_detail_id = last THEN NULL WHEN s = 0 THEN 0 ELSE (total * value) // s END AS share
    FROM w
),
alloc AS (
    SELECT order_detail_id, order_id,
           CAST(CAST(coalesce(share, total - coalesce(sum(share) OVER (PARTITION BY order_id), 0)) AS DECIMAL(38,0)) / 100
                AS DECIMAL(18,2)) AS final_detail_amount
    FROM sh
)
SELECT * FROM alloc
