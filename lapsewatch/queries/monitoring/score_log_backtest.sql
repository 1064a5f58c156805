WITH routed AS (
    SELECT requests.*, model_version
    FROM $decoded_typed_requests requests
    ASOF JOIN $deployments live ON received_at >= deployed_at
), entries AS (
    SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS day,
           {'model_version': model_version, 'month': date_trunc('month', day)::DATE} AS grp
    FROM $routed_typed_answers
    WHERE accepted
), scored AS (
    SELECT grp, round(proba_churn, 9) AS score, riesgo,
           if(EXISTS (
               FROM shop_orders o
               WHERE o.user_id = entries.user_id AND order_date BETWEEN day + 1 AND day + 30
           ), 0, 1) AS label
    FROM entries
    WHERE user_id IS NOT NULL AND day + 30 <= DATE '2025-06-30'
)
SELECT grp.model_version, grp.month, logged, coalesce(predictions, 0) AS predictions,
       coalesce(churners, 0) AS churners, coalesce(flagged, 0) AS flagged,
       roc_auc, pr_auc, precision_top10, recall_top10
FROM (SELECT grp, count(*) AS logged FROM entries GROUP BY grp)
LEFT JOIN $backtest_figures USING (grp)
