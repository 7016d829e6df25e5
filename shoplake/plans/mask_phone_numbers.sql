-- Phones of 17-field activity lines masked in both house styles.
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM activity_lines)
SELECT p[1] AS uid, p[10] AS phone,
       CASE WHEN length(p[10]) = 0 THEN p[10]
            WHEN length(p[10]) >= 11 THEN substr(p[10], 1, 3) || 'xxxx' || substr(p[10], 8, 4)
            ELSE 'xxxx' END AS phone_fixed,
       regexp_replace(p[10], '([0-9]{3})[0-9]{4}([0-9]{4})', '\1****\2', 'g') AS phone_pattern
FROM f WHERE len(p) = 17
