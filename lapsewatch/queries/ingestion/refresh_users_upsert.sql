WITH winners AS (
    SELECT user_id, signup_date, region, canal
    FROM $ingest_users_csv parsed
    JOIN user_csv_lines USING (line_id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT w.*,
       CASE WHEN u.user_id IS NULL THEN 'inserted'
            WHEN w.signup_date IS DISTINCT FROM u.signup_date OR w.region IS DISTINCT FROM u.region
              OR w.canal IS DISTINCT FROM u.canal THEN 'updated'
            ELSE 'unchanged' END AS change
FROM winners w
LEFT JOIN shop_users u ON u.user_id = w.user_id
UNION ALL
SELECT *, 'unchanged' FROM shop_users ANTI JOIN winners USING (user_id)
