-- The 21 configured payload members of valid behaviour lines as text.
WITH v AS (
    SELECT src_file, line, string_split(regexp_replace(line, '\t+$', ''), chr(9))[10] AS body
    FROM behavior_lines
    WHERE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) = 10
      AND string_split(regexp_replace(line, '\t+$', ''), chr(9))[10] <> ''
),
r AS (SELECT src_file, line, CASE WHEN len(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')) > 0 THEN CASE WHEN instr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[-1], '=') > 0 THEN substr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[-1], instr(list_filter(string_split(body, '&'), lambda x: split_part(x, '=', 1) = 'log')[-1], '=') + 1) ELSE '' END END AS raw FROM v),
d AS (SELECT TRY(url_decode(replace(replace(replace(regexp_replace(raw, '%([0-9A-Fa-f]{2})', chr(1) || '\1', 'g'), '%', ''), chr(1), '%'), '+', '%20'))) AS dec FROM r),
p AS (SELECT CASE WHEN instr(dec, '{') > 0 THEN substr(dec, instr(dec, '{')) END AS payload FROM d)
SELECT  json_extract_string(payload, '$.imei') AS imei, json_extract_string(payload, '$.ip') AS ip, json_extract_string(payload, '$.lat') AS lat, json_extract_string(payload, '$.lng') AS lng, json_extract_string(payload, '$.macad') AS macad, json_extract_string(payload, '$.model') AS model, json_extract_string(payload, '$.os') AS os, json_extract_string(payload, '$.ts') AS ts, json_extract_string(payload, '$.uid') AS uid, json_extract_string(payload, '$.unet') AS unet, json_extract_string(payload, '$.ver') AS ver, json_extract_string(payload, '$.value.cid') AS cid, json_extract_string(payload, '$.value.cosid') AS cosid, json_extract_string(payload, '$.value.cpid') AS cpid, json_extract_string(payload, '$.value.optype') AS optype, json_extract_string(payload, '$.value.stapos') AS stapos, json_extract_string(payload, '$.value.tms') AS tms, json_extract_string(payload, '$.value.uid') AS value_uid, json_extract_string(payload, '$.value.vdsize') AS vdsize, json_extract_string(payload, '$.value.wid') AS wid, json_extract_string(payload, '$.value.wsize') AS wsize
FROM p WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
