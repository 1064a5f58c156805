WITH lines AS (FROM order_csv_lines),
assessed AS (
    SELECT line_id, f,
           CASE WHEN len(f) IS DISTINCT FROM 6 THEN 'malformed'
                WHEN NOT regexp_full_match(f[1], '-?\d+')
                  OR f[1] IS NOT NULL AND try_cast(f[1] AS BIGINT) IS NULL
                  OR f[2] IS NULL
                  OR NOT regexp_full_match(f[3], '\d{4}-\d\d-\d\d') OR f[3] LIKE '0000%'
                  OR f[3] IS NOT NULL AND try_cast(f[3] AS DATE) IS NULL
                  OR NOT regexp_full_match(f[4], '-?\d{1,16}(\.\d\d?)?')
                  OR f[6] NOT IN ('0', '1') THEN 'bad_value'
           END AS reject_reason
    FROM $csv_fields
)
SELECT line_id, v[1]::BIGINT AS user_id, v[2] AS order_id, v[3]::DATE AS order_date,
       v[4]::DECIMAL(18, 2) AS amount, v[5] AS category, v[6]::INT AS coupon_flag, reject_reason
FROM (SELECT *, if(reject_reason IS NULL, f, NULL) AS v FROM assessed)
