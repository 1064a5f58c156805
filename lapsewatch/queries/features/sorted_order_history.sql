SELECT user_id, row_number() OVER in_order AS order_no, order_date, order_id, amount,
       (order_date - lag(order_date) OVER in_order)::INT AS days_since_previous
FROM shop_orders
WHERE user_id IS NOT NULL AND order_date <= DATE '2024-12-01'
WINDOW in_order AS (
    PARTITION BY user_id ORDER BY order_date, order_id NULLS LAST, amount NULLS LAST
)
