-- Copies of each (uid, event_key, event_time) among parsed activity lines.
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM activity_lines),
t AS (
    SELECT p[1] AS uid, p[2] AS user_name, p[3] AS nickname, CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS age, CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS level,
           p[6] AS city, p[7] AS device, p[8] AS os, p[9] AS app_ver, p[10] AS phone, p[11] AS email,
           CASE WHEN regexp_full_match(p[12], '-?[0-9]+') THEN TRY_CAST(p[12] AS INTEGER) END AS page, CASE WHEN regexp_full_match(p[13], '-?[0-9]+') THEN TRY_CAST(p[13] AS INTEGER) END AS duration, CASE WHEN regexp_full_match(p[14], '-?[0-9]+') THEN TRY_CAST(p[14] AS BIGINT) END AS item_id, p[15] AS event_key,
           p[16] AS channel, CASE WHEN regexp_full_match(p[17], '-?[0-9]+') THEN TRY_CAST(p[17] AS BIGINT) END AS event_time
    FROM f WHERE len(p) = 17
),
parsed AS (
    SELECT * FROM t
    WHERE age IS NOT NULL AND level IS NOT NULL AND page IS NOT NULL AND duration IS NOT NULL
      AND item_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT uid, event_key, event_time, count(*) AS copies FROM parsed GROUP BY ALL
