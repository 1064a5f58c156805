WITH customers AS $churn_features,
cells AS (
    SELECT user_id,
           unnest(['freq_180', 'spend_total', 'spend_avg', 'coupon_rate', 'recency_days',
                   'tenure_days', 'arpu']) AS feature,
           unnest([freq_180, spend_total, spend_avg, coupon_rate, recency_days,
                   tenure_days, arpu]) AS value
    FROM customers
    UNION ALL SELECT user_id, 'share_' || category, share FROM $category_spend_shares
    UNION ALL SELECT user_id, 'region_' || region, 1 FROM shop_users
    UNION ALL SELECT user_id, 'canal_' || canal, 1 FROM shop_users
)
SELECT user_id, position, feature, value, churn_30d
FROM cells
JOIN customers USING (user_id)
JOIN $feature_vocabulary vocabulary USING (feature)
WHERE value <> 0
