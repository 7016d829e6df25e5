-- Device, event time and UTC day of each usable app record, once per position.
WITH valid AS (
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
           coalesce(length(json_extract_string(value, '$.start')) > 0, false) AS is_start
    FROM valid
),
keys AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, mid, ts, is_start,
           DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS dt
    FROM rows WHERE mid IS NOT NULL AND ts IS NOT NULL
)
SELECT msg_partition, msg_offset, mid, ts, dt FROM keys
