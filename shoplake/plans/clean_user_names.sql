-- User names of valid behaviour lines without line feeds.
SELECT src_file, string_split(line, chr(9))[2] AS raw_name,
       replace(string_split(line, chr(9))[2], chr(10), '') AS user_name
FROM behavior_lines
WHERE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) = 10
  AND string_split(regexp_replace(line, '\t+$', ''), chr(9))[10] <> ''
