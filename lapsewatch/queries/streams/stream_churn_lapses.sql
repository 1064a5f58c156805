SELECT user_id, order_date AS last_order_date, order_date + 30 AS churned_on,
       lead(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS returned_on
FROM (
    SELECT DISTINCT user_id, order_date
    FROM shop_orders
    WHERE user_id IS NOT NULL AND order_date <= DATE '2025-06-30'
)
QUALIFY churned_on <= DATE '2025-06-30' AND (returned_on IS NULL OR returned_on > churned_on)
