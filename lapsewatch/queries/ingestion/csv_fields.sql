-- The data lines of `lines`, which the enclosing query defines, with their list of fields.
-- The list is null if a field is not well formed.
SELECT *,
       CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS f
FROM lines
WHERE line_no <> 1
