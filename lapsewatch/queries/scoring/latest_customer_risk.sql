SELECT user_id, prediction_id, logged_at, model_version, proba_churn, riesgo,
       lag(riesgo) OVER in_order AS previous_riesgo,
       row_number() OVER in_order AS predictions
FROM (SELECT DISTINCT * FROM prediction_log WHERE user_id IS NOT NULL)
WINDOW in_order AS (PARTITION BY user_id ORDER BY logged_at, prediction_id)
QUALIFY lead(prediction_id) OVER in_order IS NULL
