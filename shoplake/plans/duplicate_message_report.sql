-- Replays and resends per topic dump.
SELECT 'app_log' AS source, count(*) AS total_rows,
       count(DISTINCT (msg_partition, msg_offset)) AS positions, count(DISTINCT value) AS distinct_values
FROM app_log
UNION ALL
SELECT 'binlog_events', count(*), count(DISTINCT (msg_partition, msg_offset)), count(DISTINCT value)
FROM binlog_events
UNION ALL
SELECT 'canal_batches', count(*), count(DISTINCT (msg_partition, msg_offset)), count(DISTINCT value)
FROM canal_batches
