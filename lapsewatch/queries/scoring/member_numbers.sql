-- Each row of `fields`, which the enclosing query defines, with the finite number that its JSON
-- `member` is, spells or stands for.
SELECT *,
       CASE WHEN json_type(member) = 'BOOLEAN' THEN if(spelling = 'true', 1, 0)
            WHEN regexp_full_match(spelling, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             AND isfinite(try_cast(spelling AS DOUBLE)) THEN try_cast(spelling AS DOUBLE)
       END AS number
FROM (SELECT *, json_extract_string(member, '$') AS spelling FROM fields)
