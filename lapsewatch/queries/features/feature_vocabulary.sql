WITH history AS (
    FROM shop_orders WHERE user_id IS NOT NULL AND order_date <= DATE '2024-12-01'
), buyers AS (
    FROM shop_users SEMI JOIN history USING (user_id)
), features (place, feature, level) AS (
    VALUES (0, 'freq_180', NULL), (1, 'spend_total', NULL), (2, 'spend_avg', NULL),
           (3, 'coupon_rate', NULL), (4, 'recency_days', NULL), (5, 'tenure_days', NULL),
           (6, 'arpu', NULL)
    UNION
    SELECT 7, 'share_' || category, category FROM history WHERE category IS NOT NULL
    UNION
    SELECT 8, 'region_' || region, region FROM buyers
    WHERE region > (SELECT min(region) FROM buyers)
    UNION
    SELECT 9, 'canal_' || canal, canal FROM buyers WHERE canal > (SELECT min(canal) FROM buyers)
)
SELECT (row_number() OVER (ORDER BY place, level) - 1)::INT AS position, feature, level
FROM features
