-- Line value per SKU over 20-second windows sliding by 10 seconds.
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
starts AS (
    SELECT d.*, to_timestamp(10 * floor(epoch(create_time) / 10)) AS w0 FROM details d
    WHERE create_time IS NOT NULL
),
both_windows AS (
    SELECT sku_id, order_price, sku_num, w0 AS window_start FROM starts
    UNION ALL
    SELECT sku_id, order_price, sku_num, w0 - INTERVAL 10 SECOND FROM starts
)
SELECT sku_id, window_start, window_start + INTERVAL 20 SECOND AS window_end, count(*) AS lines,
       CAST(sum(order_price * sku_num) AS DECIMAL(18,2)) AS amount
FROM both_windows GROUP BY sku_id, window_start
