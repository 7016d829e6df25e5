-- Joined order lines, each once per memory of its order; a memory ends when more than ten minutes pass without a row.
WITH env AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, value FROM binlog_events
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
e AS (
    SELECT msg_partition, msg_offset, msg_time,
           json_extract_string(value, '$.database') AS db_name,
           json_extract_string(value, '$.table') AS table_name,
           json_extract_string(value, '$.type') AS type,
           CASE json_type(value, '$.ts') WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(value, '$.ts'), '[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END END AS ts,
           json_extract(value, '$.data') AS data,
           json_extract(value, '$.old') AS old
    FROM env
),
ov AS (
    SELECT msg_partition, msg_offset, msg_time, ts, TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS key, data
    FROM e
    WHERE db_name = 'shopdb' AND table_name = 'order_info' AND type IN ('insert', 'update', 'bootstrap-insert')
      AND json_type(data) = 'OBJECT' AND json_array_length(json_keys(data)) > 0
      AND TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) IS NOT NULL
),
dv AS (
    SELECT msg_partition, msg_offset, msg_time, ts, TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS key, data
    FROM e
    WHERE db_name = 'shopdb' AND table_name = 'order_detail' AND type IN ('insert', 'update', 'bootstrap-insert')
      AND json_type(data) = 'OBJECT' AND json_array_length(json_keys(data)) > 0
      AND TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) IS NOT NULL
),
pairs AS (
    SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset,
           d.msg_partition AS detail_partition, d.msg_offset AS detail_offset,
           greatest(o.msg_time, d.msg_time) AS joined_at, o.key AS order_id, d.key AS order_detail_id,
           json_extract_string(o.data, '$.order_status') AS order_status,
           TRY_CAST(json_extract_string(o.data, '$.final_total_amount') AS DECIMAL(18,2)) AS final_total_amount,
           TRY_CAST(json_extract_string(d.data, '$.sku_id') AS BIGINT) AS sku_id,
           TRY_CAST(json_extract_string(d.data, '$.order_price') AS DECIMAL(18,2)) AS order_price,
           TRY_CAST(json_extract_string(d.data, '$.sku_num') AS BIGINT) AS sku_num
    FROM ov o JOIN dv d ON o.key = TRY_CAST(json_extract_string(d.data, '$.order_id') AS BIGINT)
    WHERE abs(epoch(try_strptime(json_extract_string(o.data, '$.create_time'), '%Y-%m-%d %H:%M:%S'))
              - epoch(try_strptime(json_extract_string(d.data, '$.create_time'), '%Y-%m-%d %H:%M:%S'))) <= 10
),
gaps AS (
    SELECT *, coalesce(joined_at > lag(joined_at) OVER w + INTERVAL 10 MINUTE, true) AS starts
    FROM pairs WINDOW w AS (PARTITION BY order_id ORDER BY joined_at, order_partition, order_offset, detail_partition, detail_offset)
),
memories AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY order_id ORDER BY joined_at, order_partition, order_offset, detail_partition, detail_offset
                                             ROWS UNBOUNDED PRECEDING) AS memory
    FROM gaps
)
SELECT * EXCLUDE (starts, memory) FROM memories
QUALIFY row_number() OVER (PARTITION BY order_id, memory, order_detail_id
                           ORDER BY joined_at, order_partition, order_offset, detail_partition, detail_offset) = 1
