SELECT user_id, min(order_date) AS first_rebuy_date, count(*) AS horizon_orders
FROM shop_orders
WHERE user_id IS NOT NULL AND order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY user_id
