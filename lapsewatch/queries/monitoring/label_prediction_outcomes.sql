SELECT prediction_id, p.user_id, day AS predicted_on, model_version, proba_churn, riesgo,
       min(order_date) AS first_rebuy_date,
       if(first_rebuy_date IS NULL, 1, 0) AS churned
FROM $logged_predictions p
LEFT JOIN (SELECT DISTINCT user_id, order_date FROM shop_orders) o
    ON o.user_id = p.user_id AND order_date BETWEEN day + 1 AND day + 30
WHERE p.user_id IS NOT NULL AND day + 30 <= DATE '2025-06-30'
GROUP BY 1, 2, 3, 4, 5, 6
