SELECT coalesce(nullif(lower(trim(u.region, ' ')), ''), 'unknown') AS region,
       coalesce(nullif(lower(trim(u.canal, ' ')), ''), 'unknown') AS canal,
       count(*) AS customers,
       sum(churn_30d)::BIGINT AS churners,
       avg(churn_30d) AS churn_rate,
       sum(churn_30d * spend_total) AS churner_spend
FROM $churn_features f
LEFT JOIN shop_users u USING (user_id)
GROUP BY 1, 2
