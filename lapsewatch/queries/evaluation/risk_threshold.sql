SELECT run_id, candidate, count(*) AS customers, threshold AS threshold_top10,
       count(*) FILTER (proba_churn >= threshold) AS flagged
FROM holdout_scores
JOIN $risk_cuts cuts USING (run_id, candidate)
WHERE top_percent = 10
GROUP BY run_id, candidate, threshold
