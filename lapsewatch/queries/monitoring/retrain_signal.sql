WITH assessed AS (
    SELECT model_version, month, pr_auc, recall_top10,
           date_diff('month', trained_on, month) >= 3 AS age_due,
           coalesce(pr_auc < 0.9 * baseline_pr_auc OR recall_top10 < 0.9 * baseline_recall, false)
               AS degraded
    FROM $backtest_metrics backtest
    JOIN model_bundles USING (model_version)
), drift AS (
    SELECT month, count(DISTINCT feature) AS features
    FROM (
        SELECT month, feature, drifted FROM $numeric_drift
        UNION ALL
        SELECT month, feature, drifted FROM $categorical_drift
    )
    WHERE drifted
    GROUP BY month
)
SELECT j.*,
       j.degraded AND coalesce(p.degraded, false) AS sustained_drop,
       coalesce(changes.business_change, false) AS business_change,
       j.age_due OR sustained_drop OR coalesce(changes.business_change, false) AS retrain,
       coalesce(drift.features, 0)::INT AS drifted_features
FROM assessed j
LEFT JOIN assessed p ON p.model_version = j.model_version AND p.month + INTERVAL 1 MONTH = j.month
LEFT JOIN $business_change_signal changes ON changes.month = j.month
LEFT JOIN drift ON drift.month = j.month
