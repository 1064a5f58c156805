SELECT run_id, user_id, candidate, proba_churn, y_true
FROM holdout_scores
JOIN $select_best_model places USING (run_id, candidate)
WHERE is_best
