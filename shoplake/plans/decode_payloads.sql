-- The decoded log payload of each valid behaviour line, from its first brace.
WITH v AS (
    SELECT src_file, line, string_split(regexp_replace(line, '\t+$', ''), chr(9))[10] AS body
    FROM behavior_lines
    WHERE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) = 10
      AND string_split(regexp_replace(line, '\t+$', ''), chr(9))[10] <> ''
),
r AS (SELECT src_file, line, CASE WHEN len(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')) > 0 THEN CASE WHEN instr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[-1], '=') > 0 THEN substr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[-1], instr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[-1], '=') + 1) ELSE '' END END AS raw FROM v),
d AS (SELECT src_file, line, TRY(url_decode(replace(replace(replace(regexp_replace(raw, '%([0-9A-Fa-f]{2})', chr(1) || '\1', 'g'), '%', ''), chr(1), '%'), '+', '%20'))) AS dec FROM r)
SELECT src_file, line, CASE WHEN instr(dec, '{') > 0 THEN substr(dec, instr(dec, '{')) END AS payload FROM d
