SELECT user_id,
       max(order_date) AS last_date,
       count(order_id) AS freq_180,
       coalesce(sum(amount), 0)::DOUBLE AS spend_total,
       coalesce(avg(amount), 0) AS spend_avg,
       coalesce(avg(coupon_flag), 0) AS coupon_rate
FROM shop_orders
WHERE user_id IS NOT NULL AND order_date <= DATE '2024-12-01'
GROUP BY user_id
