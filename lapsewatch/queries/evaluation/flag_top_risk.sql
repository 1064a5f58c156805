SELECT run_id, candidate, user_id, proba_churn,
       proba_churn >= threshold AS is_top10_risk,
       if(is_top10_risk, 'ALTO', 'BAJO') AS riesgo
FROM holdout_scores
JOIN $risk_cuts cuts USING (run_id, candidate)
WHERE top_percent = 10
