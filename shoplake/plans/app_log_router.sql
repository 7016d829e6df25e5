-- Each JSON-object record once with its topic.
SELECT DISTINCT msg_partition, msg_offset,
       CASE WHEN coalesce(length(json_extract_string(value, '$.start')) > 0, false)
            THEN 'app_start' ELSE 'app_event' END AS topic,
       value
FROM app_log
WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
