WITH lines AS (FROM user_csv_lines),
assessed AS (
    SELECT line_id, f,
           CASE WHEN len(f) IS DISTINCT FROM 4 THEN 'malformed'
                WHEN try_cast(f[1] AS BIGINT) IS NULL OR NOT regexp_full_match(f[1], '-?\d+')
                  OR NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d') OR f[2] LIKE '0000%'
                  OR f[2] IS NOT NULL AND try_cast(f[2] AS DATE) IS NULL THEN 'bad_value'
           END AS reject_reason
    FROM $csv_fields
)
SELECT line_id, v[1]::BIGINT AS user_id, v[2]::DATE AS signup_date, v[3] AS region, v[4] AS canal,
       reject_reason
FROM (SELECT *, if(reject_reason IS NULL, f, NULL) AS v FROM assessed)
