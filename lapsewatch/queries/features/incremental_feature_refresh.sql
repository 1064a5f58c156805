WITH builds AS (
    SELECT 'final' AS build, * FROM shop_orders
    UNION ALL
    SELECT 'first', * FROM shop_orders WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
), customers AS (
    SELECT build, user_id,
           count(order_id) FILTER (in_history) AS freq_180,
           coalesce(sum(amount) FILTER (in_history), 0) AS spend,
           (DATE '2024-12-01' - max(order_date) FILTER (in_history))::INT AS recency_days,
           min(if(order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31', 0, 1)) AS churn_30d
    FROM (SELECT *, order_date <= DATE '2024-12-01' AS in_history FROM builds)
    WHERE user_id IS NOT NULL
    GROUP BY build, user_id
    HAVING bool_or(in_history)
)
SELECT n.user_id, n.freq_180, n.spend::DOUBLE AS spend_total, n.recency_days, n.churn_30d,
       CASE WHEN e.user_id IS NULL THEN 'inserted'
            WHEN (n.freq_180, n.spend, n.recency_days, n.churn_30d)
               = (e.freq_180, e.spend, e.recency_days, e.churn_30d) THEN 'unchanged'
            ELSE 'updated' END AS change,
       coalesce(n.churn_30d <> e.churn_30d, false) AS label_flipped
FROM customers n
LEFT JOIN customers e ON e.user_id = n.user_id AND e.build = 'first'
WHERE n.build = 'final'
