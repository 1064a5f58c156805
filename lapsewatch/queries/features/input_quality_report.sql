WITH user_checks AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (signup_date IS NULL) AS no_signup_date,
           count(*) - count(*) FILTER (region IN ('Norte', 'Centro', 'Sur')) AS unknown_region,
           count(*) - count(*) FILTER (canal IN ('Tienda', 'Web', 'WhatsApp')) AS unknown_canal,
           count(*) - count(buyers.user_id) AS never_ordered
    FROM shop_users u
    LEFT JOIN (SELECT DISTINCT user_id FROM shop_orders) buyers ON buyers.user_id = u.user_id
), order_checks AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (
               o.user_id IS NULL OR order_id IS NULL OR order_date IS NULL OR amount IS NULL
               OR category IS NULL OR coupon_flag IS NULL
           ) AS null_field,
           count(o.user_id) - count(u.user_id) AS unknown_user,
           count(*) FILTER (order_date < signup_date) AS before_signup,
           count(order_id) - count(DISTINCT order_id) AS repeated_order_id,
           count(*) FILTER (amount < 0) AS negative_amount,
           count(*) - count(*) FILTER (category IN ('Vino', 'Cerveza', 'Destilado', 'Accesorio'))
               AS unknown_category
    FROM shop_orders o
    LEFT JOIN shop_users u ON u.user_id = o.user_id
)
SELECT check_name, failed_rows, total_rows
FROM (
    UNPIVOT (FROM user_checks UNION ALL BY NAME FROM order_checks)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows
)
