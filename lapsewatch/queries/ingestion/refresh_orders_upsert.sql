WITH winners AS (
    SELECT user_id, order_id, order_date, amount, category, coupon_flag, exported_at AS loaded_at
    FROM $ingest_orders_csv parsed
    JOIN order_csv_lines USING (line_id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT *, 'extract' AS source FROM winners
UNION ALL
SELECT *, 'stored' FROM shop_orders ANTI JOIN winners USING (order_id)
