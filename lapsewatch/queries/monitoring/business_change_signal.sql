WITH sales AS (
    SELECT date_trunc('month', order_date)::DATE AS month, coupon_flag,
           nullif(lower(trim(category, ' ')), '') AS category,
           nullif(lower(trim(canal, ' ')), '') AS canal
    FROM shop_orders
    LEFT JOIN shop_users USING (user_id)
    WHERE order_date IS NOT NULL
), months AS (
    SELECT month, count(*) AS orders,
           count(DISTINCT category) FILTER (month = category_debut AND month > earliest)
               AS new_categories,
           count(DISTINCT canal) FILTER (month = canal_debut AND month > earliest) AS new_canals,
           avg(coupon_flag) AS coupon_rate
    FROM (
        SELECT *, min(month) OVER () AS earliest,
               min(month) OVER (PARTITION BY category) AS category_debut,
               min(month) OVER (PARTITION BY canal) AS canal_debut
        FROM sales
    )
    GROUP BY month
)
SELECT m.*,
       coalesce(round(abs(m.coupon_rate - p.coupon_rate), 9) > 0.1, false) AS campaign_shift,
       m.new_categories > 0 OR m.new_canals > 0 OR campaign_shift AS business_change
FROM months m
LEFT JOIN months p ON p.month + INTERVAL 1 MONTH = m.month
