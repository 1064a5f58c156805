SELECT DISTINCT run_id, candidate,
       dense_rank() OVER downwards AS point,
       proba_churn AS threshold,
       count(*) OVER downwards AS flagged,
       (sum(y_true) OVER downwards)::BIGINT AS true_positives,
       true_positives / flagged AS precision,
       true_positives / nullif(sum(y_true) OVER (PARTITION BY run_id, candidate), 0) AS recall
FROM holdout_scores
WINDOW downwards AS (PARTITION BY run_id, candidate ORDER BY proba_churn DESC)
UNION ALL
SELECT DISTINCT run_id, candidate, 0, NULL, 0, 0, 1, 0 FROM holdout_scores
