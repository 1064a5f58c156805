WITH logged AS $logged_values,
order_days AS (
    SELECT user_id, order_date, count(order_id) AS orders, sum(amount) AS spend
    FROM shop_orders
    GROUP BY ALL
), recomputed AS (
    SELECT asked.user_id, day, MAP {
               'freq_180': sum(orders)::DOUBLE,
               'spend_total': coalesce(sum(spend), 0)::DOUBLE,
               'recency_days': day - max(order_date),
               'tenure_days': greatest(coalesce(day - signup_date, 0), 0)
           } AS by_rule
    FROM (SELECT DISTINCT user_id, day FROM logged) asked
    JOIN order_days o ON o.user_id = asked.user_id AND order_date <= day
    LEFT JOIN shop_users u ON u.user_id = asked.user_id
    GROUP BY asked.user_id, day, signup_date
)
SELECT month, feature,
       count(*) AS compared,
       count(*) FILTER (gap > 0.005) AS mismatched,
       avg(gap) FILTER (gap > 0.005) AS mean_abs_diff
FROM (
    SELECT *, abs(value - by_rule[feature]) AS gap FROM logged JOIN recomputed USING (user_id, day)
)
GROUP BY ALL
