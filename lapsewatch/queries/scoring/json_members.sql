-- Each row of `documents` (id, body), which the enclosing query defines, with the member names and
-- values of its body, last first. Both are null unless the body is a strict JSON object.
SELECT *,
       list_reverse(json_keys(document)) AS names,
       list_reverse(json_extract(document, '$.*')) AS members
FROM (
    SELECT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
               regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
           ) THEN body END AS document
    FROM documents
)
