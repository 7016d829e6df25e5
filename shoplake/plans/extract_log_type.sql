-- Log type and raw log text of each valid behaviour line whose parameters decode.
WITH v AS (
    SELECT src_file, line, string_split(regexp_replace(line, '\t+$', ''), chr(9))[10] AS body
    FROM behavior_lines
    WHERE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) = 10
      AND string_split(regexp_replace(line, '\t+$', ''), chr(9))[10] <> ''
),
r AS (SELECT src_file, line, CASE WHEN len(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'ltype')) > 0 THEN CASE WHEN instr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'ltype')[-1], '=') > 0 THEN substr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'ltype')[-1], instr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'ltype')[-1], '=') + 1) ELSE '' END END AS t_raw, CASE WHEN len(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')) > 0 THEN CASE WHEN instr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[-1], '=') > 0 THEN substr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[-1], instr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[-1], '=') + 1) ELSE '' END END AS l_raw FROM v),
d AS (SELECT src_file, line, t_raw, l_raw, TRY(url_decode(replace(replace(replace(regexp_replace(t_raw, '%([0-9A-Fa-f]{2})', chr(1) || '\1', 'g'), '%', ''), chr(1), '%'), '+', '%20'))) AS t, TRY(url_decode(replace(replace(replace(regexp_replace(l_raw, '%([0-9A-Fa-f]{2})', chr(1) || '\1', 'g'), '%', ''), chr(1), '%'), '+', '%20'))) AS l FROM r)
SELECT src_file, line, coalesce(t, '') AS en_type, coalesce(l, '') AS log_str FROM d
WHERE (t_raw IS NULL OR t IS NOT NULL) AND (l_raw IS NULL OR l IS NOT NULL)
