SELECT run_id, candidate, top_percent, threshold,
       count(*) FILTER (proba_churn >= threshold) AS flagged,
       avg(y_true) FILTER (proba_churn >= threshold) AS precision,
       sum(y_true) FILTER (proba_churn >= threshold) / nullif(sum(y_true), 0) AS recall,
       avg(y_true) FILTER (proba_churn >= threshold) / nullif(avg(y_true), 0) AS lift
FROM holdout_scores
JOIN $risk_cuts cuts USING (run_id, candidate)
GROUP BY run_id, candidate, top_percent, threshold
