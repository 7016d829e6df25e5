-- Behaviour lines with ten fields once trailing tabs are removed, the tenth non-empty.
SELECT line, src_file FROM behavior_lines
WHERE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) = 10
  AND string_split(regexp_replace(line, '\t+$', ''), chr(9))[10] <> ''
