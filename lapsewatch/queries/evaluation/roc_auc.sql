WITH scored AS (
    SELECT *, (run_id, candidate) AS grp, proba_churn AS score, y_true AS label FROM holdout_scores
)
SELECT run_id, candidate,
       count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       avg(negatives_beaten) FILTER (label = 1) AS roc_auc
FROM $scores_in_order
GROUP BY ALL
