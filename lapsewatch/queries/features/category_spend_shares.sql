WITH spend AS (
    SELECT user_id, category, coalesce(sum(amount), 0) AS exact
    FROM shop_orders
    WHERE order_date <= DATE '2024-12-01' AND user_id IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, category, exact::DOUBLE AS spend,
       exact::DOUBLE / coalesce(nullif(sum(exact) OVER customer, 0), 1)::DOUBLE AS share
FROM spend
WINDOW customer AS (PARTITION BY user_id)
