SELECT model_version,
       count(*) AS customers,
       avg(proba_churn) AS mean_proba,
       count(*) FILTER (riesgo = 'ALTO') AS flagged,
       count(*) FILTER (riesgo = 'ALTO' AND current_riesgo = 'BAJO') AS newly_flagged,
       count(*) FILTER (riesgo = 'BAJO' AND current_riesgo = 'ALTO') AS no_longer_flagged,
       avg(abs(proba_churn - current_proba)) AS mean_abs_diff
FROM (
    SELECT *,
           arg_max(riesgo, model_version) OVER (PARTITION BY user_id) AS current_riesgo,
           arg_max(proba_churn, model_version) OVER (PARTITION BY user_id) AS current_proba
    FROM $customer_scores_by_version
)
GROUP BY model_version
