-- Visits of each device, cut where more than half an hour passes without a record.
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
           coalesce(length(json_extract_string(value, '$.start')) > 0, false) AS is_start, json_extract_string(value, '$.page.page_id') AS page_id
    FROM valid
),
keys AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, mid, ts, page_id,
           DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS dt
    FROM rows WHERE mid IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000, false) AS starts FROM keys
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mid ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS records, count(page_id) AS page_views,
       (min(struct_pack(ts := ts, page_id := page_id)) FILTER (page_id IS NOT NULL)).page_id AS entry_page
FROM numbered GROUP BY mid, visit
