-- What each batch of at most 1,000 messages a partition takes.
WITH positions AS (SELECT DISTINCT msg_partition, msg_offset FROM binlog_events),
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1) // 1000 AS batch_no FROM positions
)
SELECT batch_no, msg_partition, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS messages
FROM placed GROUP BY batch_no, msg_partition
