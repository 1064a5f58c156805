WITH scored AS (
    SELECT *, (run_id, candidate) AS grp, proba_churn AS score, y_true AS label FROM holdout_scores
)
SELECT run_id, candidate,
       count(*) AS customers,
       count(*) FILTER (label = 1) AS positives,
       avg(precision_here) FILTER (label = 1) AS pr_auc
FROM $scores_in_order
GROUP BY ALL
