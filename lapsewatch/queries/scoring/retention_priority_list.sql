WITH flagged AS (
    SELECT user_id, proba_churn, (logged_at AT TIME ZONE 'UTC')::DATE AS flagged_on
    FROM $latest_customer_risk
    WHERE riesgo = 'ALTO'
)
SELECT f.user_id, row_number() OVER (ORDER BY proba_churn DESC, f.user_id) AS priority,
       proba_churn, flagged_on
FROM flagged f
ANTI JOIN shop_orders o ON o.user_id = f.user_id AND order_date > flagged_on
