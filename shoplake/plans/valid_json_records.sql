-- App-log messages whose value is one JSON object, copies kept.
SELECT * FROM app_log
WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
