-- Items shown and ordered per day and SKU.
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
valid AS (
    SELECT * FROM app_log
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
rows AS (
    SELECT msg_partition, msg_offset, msg_time,
           json_extract_string(value, '$.common.mid') AS mid,
           CASE json_type(value, '$.ts')
               WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT)
               WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT)
               WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(value, '$.ts'), '[0-9]+')
                                        THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END
           END AS ts,
           coalesce(length(json_extract_string(value, '$.start')) > 0, false) AS is_start, json_extract(value, '$.displays') AS displays
    FROM valid
),
keys AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, mid, ts, displays,
           DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS dt
    FROM rows WHERE mid IS NOT NULL AND ts IS NOT NULL
),
elements AS (
    SELECT mid, dt, unnest(CAST(displays AS JSON[])) AS display FROM keys WHERE json_type(displays) = 'ARRAY'
),
shown AS (
    SELECT dt, mid, TRY_CAST(json_extract_string(display, '$.item') AS BIGINT) AS sku_id FROM elements
    WHERE json_extract_string(display, '$.item_type') = 'sku_id' AND regexp_full_match(json_extract_string(display, '$.item'), '[0-9]+')
),
facts AS (
    SELECT dt, sku_id, count(*) AS exposures, count(DISTINCT mid) AS devices, 0 AS lines, 0 AS units
    FROM shown WHERE sku_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT CAST(create_time AS DATE), sku_id, 0, 0, count(*), sum(coalesce(sku_num, 0))
    FROM details WHERE sku_id IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL
)
SELECT dt, sku_id, sum(exposures) AS exposures, sum(devices) AS devices, sum(lines) AS lines, sum(units) AS units FROM facts GROUP BY ALL
